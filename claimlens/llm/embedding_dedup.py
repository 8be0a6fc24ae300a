"""Near-duplicate vectors by cosine, comparing every pair of equally long vectors.

At the usual thresholds nearly every part of a space of many dimensions lies
near the border of every other one, so an index that may lose no link would
have to look into most of its cells. Vectors are dealt into blocks instead,
and each pair of blocks is compared with one matrix product. The work grows
with the square of the number of vectors of a length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.workspace import Workspace, partitions

# Vectors in a block at most, on average.
BLOCK = 8_192
# Vectors of a block that are compared with another block at a time.
_ROWS = 256


def unit_vector(values: pa.ListScalar) -> np.ndarray | None:
    """The vector scaled to length one, or None if it has no direction."""
    if values.is_valid and values.values.null_count == 0 and len(values.values):
        vector = values.values.to_numpy(zero_copy_only=False).astype(float)
        top = np.abs(vector).max()
        if 0 < top < np.inf:
            vector = vector / top
            return vector / np.linalg.norm(vector)
    return None


def local_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of n points over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


_UNITS = "node long, weight long, length int, vector binary"
_FOUND = "node long, links long, root long"


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [unit_vector(v) for v in batch["embedding"]]
        good = pa.array([v is not None for v in found], pa.bool_())
        vectors = pa.array([v.tobytes() for v in found if v is not None], pa.binary())
        columns = [batch[c].filter(good) for c in ("node", "weight", "length")]
        yield pa.record_batch([*columns, vectors], names=["node", "weight", "length", "vector"])


def _compare(threshold: float):
    def run(rows: pa.Table) -> pa.Table:
        node, weight, own = (rows[c].to_numpy() for c in ("node", "weight", "own"))
        first, second = rows["first"][0].as_py(), rows["second"][0].as_py()
        vectors = np.stack([np.frombuffer(v.as_buffer()) for v in rows["vector"]])
        left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
        others = vectors[right].T
        links, label = np.zeros(len(node)), np.arange(len(node))
        for start in range(0, len(left), _ROWS):
            part = left[start : start + _ROWS]
            a, b = np.nonzero(vectors[part] @ others >= threshold)
            a, b = part[a], right[b]
            if first == second:
                a, b = a[a < b], b[a < b]
            if len(a):
                links += np.bincount(a, weight[b], len(node)) + np.bincount(b, weight[a], len(node))
                every = np.arange(len(node))
                label = local_groups(len(node), np.concatenate([a, every]), np.concatenate([b, label]))
        used = links > 0
        return pa.table({"node": node[used], "links": links[used].astype(np.int64), "root": node[label[used]]})

    return run


def near_duplicate_vectors(vectors: DataFrame, work: Workspace, threshold: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vectors.

    ``vectors`` needs columns vec_id and embedding. Vectors that are null,
    empty or zero, or hold null or non-finite values, link with nothing, and
    neither do vectors of different lengths. n_links counts the other rows
    linked directly, equal rows included; component_id is the smallest vec_id
    reachable; kept says that it is the row's own.
    """
    node = F.xxhash64("embedding").alias("node")
    rows = vectors.select("vec_id", node, F.col("embedding").cast("array<double>").alias("embedding"))
    distinct = rows.groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("weight"), F.max(F.size("embedding")).alias("length")
    )
    units = work.keep(distinct.select("node", "weight", "length", "embedding").mapInArrow(_units, _UNITS), "units")
    # Every pair of blocks is one group; there are enough of them for all tasks.
    least = math.ceil(math.sqrt(2 * partitions(vectors.sparkSession)))
    blocks = F.greatest(F.lit(least), F.ceil(F.count("*") / BLOCK)).cast("int").alias("blocks")
    dealt = units.join(F.broadcast(units.groupBy("length").agg(blocks)), "length")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")
    dealt = dealt.select("length", *pair, "own", "node", "weight", "vector")
    found = work.keep(dealt.groupBy("length", "first", "second").applyInArrow(_compare(threshold), _FOUND), "found")

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), work, "groups")
    links = found.groupBy("node").agg(F.sum("links").alias("others"))
    nodes = units.select("node", "weight").join(links, "node", "left").join(groups, "node", "left")
    nodes = nodes.withColumn("n_links", F.coalesce("others", F.lit(0)) + F.col("weight") - 1)
    labelled = rows.select("vec_id", "node").join(nodes.select("node", "n_links", "component"), "node", "left")
    labelled = labelled.withColumn("component", F.when(F.col("n_links") > 0, F.coalesce("component", "node")))
    labelled = work.keep(labelled, "labelled")
    first = labelled.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("first"))
    component_id = F.coalesce("first", "vec_id")
    return labelled.join(first, "component", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
