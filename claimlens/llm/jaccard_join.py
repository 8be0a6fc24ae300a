"""Near-duplicate texts by the Jaccard similarity of their word shingles, exactly.

Two documents link when the intersection of their shingle sets holds at least
``similarity`` percent of the union. The join is exact:

1. Only shingles that two different sets share can be in an intersection. They
   are found first; a set with too few of them links with nothing.
2. The remaining shingles are ordered from rare to frequent. Linked sets must
   meet among the first few of them, the prefix. Rare shingles are indexed one
   by one. Frequent ones are dealt into classes and indexed as pairs within a
   class: the prefix is extended by one shingle per class, so two linked sets
   that meet in frequent shingles only have two of them in some class.
3. Sets that share an index key are verified on their shingles.

Sets are compared once, however many documents have them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.components import components_by_keys
from claimlens.llm.hashing import mix, shingles, text_slices, word_hashes
from claimlens.llm.shared_keys import shared_keys
from claimlens.llm.workspace import Workspace

# A shingle in more sets than this counts as frequent.
FREQUENT = 128
_KEY_COLUMNS = ["key", "node", "n", "private", "most"]


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text, their number, and a 64-bit name of the set."""
    words, counts = word_hashes(column)
    found, sizes = shingles(words, counts, size)
    sums = np.concatenate([[0], np.cumsum(mix(found))]).astype(np.uint64)
    ends = np.cumsum(sizes)
    return found, sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))


def _set_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                _, sizes, names = shingle_sets(part["text"], size)
                columns = [part["doc_id"], part["row_key"], pa.array(sizes, pa.int64()), pa.array(names.view(np.int64))]
                yield pa.record_batch(columns, names=["doc_id", "row_key", "n_shingles", "node"])

    return run


def _entries(size: int):
    def run(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in text_slices(batch):
            found, sizes, names = shingle_sets(part["text"], size)
            yield found, np.repeat(names, sizes)

    return run


def _band(n: int) -> int:
    # Sizes of linked sets differ by less than the factor 1.34 at 75 percent; see index_keys for others.
    return int(math.log(n) / math.log(1.34))


def index_keys(
    tokens: np.ndarray, counts: np.ndarray, n: int, similarity: int, frequent: int = FREQUENT
) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of a set of n shingles, of which ``tokens`` are shared ones in rare-to-frequent order.

    ``counts`` says in how many sets each token is. Any two sets that link have
    a key in common under which neither set's limit is below the size of their
    intersection. The limit is the second result: the first shingle in common
    leaves only those after it, and if it is frequent, only frequent ones.
    """
    private = n - len(tokens)
    prefix = n - -(-similarity * n // 100) + 1
    keys = [np.zeros(0, np.uint64)]
    steps = math.ceil(math.log(100 / similarity) / math.log(1.34))
    longest = 0
    for band in range(_band(n), _band(n) + steps + 1):
        classes = max(1, math.ceil((100 - similarity) / 100 * 1.34**band))
        length = max(0, prefix + classes - private)
        longest = max(longest, length)
        often = tokens[:length][counts[:length] > frequent]
        if len(often) < 2:
            continue
        group = mix(often) % np.uint64(classes)
        order = np.lexsort((often, group))
        often, group = often[order], group[order]
        for gap in range(1, len(often)):
            same = group[gap:] == group[:-gap]
            if not same.any():
                break
            keys.append(mix(mix(often[:-gap][same] + np.uint64(band)) + often[gap:][same]))
    rare = np.flatnonzero(counts[:longest] <= frequent)
    pairs = np.unique(np.concatenate(keys))
    limits = np.concatenate([len(tokens) - rare, np.full(len(pairs), np.count_nonzero(counts > frequent))])
    return np.concatenate([mix(tokens[rare]), pairs]), limits


def _index_rows(similarity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, n, ranked in zip(batch["node"], batch["n"], batch["ranked"]):
                pairs = ranked.values.flatten()
                counts = pairs[0].to_numpy(zero_copy_only=False)
                tokens = pairs[1].to_numpy(zero_copy_only=False).view(np.uint64)
                keys, limits = index_keys(tokens, counts, n.as_py(), similarity)
                same = [np.full(len(keys), x, np.int64) for x in (node.as_py(), n.as_py(), n.as_py() - len(tokens))]
                columns = [pa.array(x) for x in (keys.view(np.int64), *same, limits.astype(np.int64))]
                yield pa.record_batch(columns, names=_KEY_COLUMNS)

    return run


def near_duplicates(docs: DataFrame, work: Workspace, size: int = 5, similarity: int = 75) -> DataFrame:
    """doc_id, row_key, n_shingles, component_id and keep for every row of docs.

    ``docs`` needs columns doc_id and text; others are ignored. component_id
    is the smallest doc_id reachable by links, the own one included. Rows with
    no words link with nothing; null ids sort last. ``row_key`` is
    ``xxhash64(doc_id, text)``; keep marks the one row_key that represents its
    component, so repeated rows share it. similarity is a percentage from 60.
    """
    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    rows = docs.select("doc_id", "text", row_key).mapInArrow(
        _set_rows(size), "doc_id long, row_key long, n_shingles long, node long"
    )
    rows = work.keep(rows, "rows")
    shared = work.keep(shared_keys(docs.select("text"), _entries(size)), "shared")

    sizes = rows.where("n_shingles > 0").groupBy("node").agg(F.first("n_shingles").alias("n"))
    enough = F.col("m") * 100 >= F.col("n") * similarity
    likely = shared.groupBy("node").agg(F.count("*").alias("m")).join(sizes, "node").where(enough)
    shared = work.keep(shared.join(likely.select("node", "n"), "node").distinct(), "likely")
    work.drop("shared")
    often = shared.groupBy("key").agg(F.count("*").alias("count")).where("count > 1")
    ranked = F.sort_array(F.collect_list(F.struct("count", "key"))).alias("ranked")
    sets = shared.join(often, "key").groupBy("node").agg(F.first("n").alias("n"), ranked)
    sets = sets.withColumn("m", F.size("ranked").cast("long")).where(enough)

    # Sets with the same shared shingles and size behave alike towards all others: one stands for them.
    sets = sets.withColumn("tokens", F.col("ranked.key")).withColumn("alike", F.xxhash64("tokens", "n"))
    sets = work.keep(sets, "sets")
    classes = sets.groupBy("alike").agg(F.min("node").alias("head"), F.count("*").alias("members"))
    alike = work.keep(sets.select("node", "n", "m", "alike").join(classes, "alike"), "alike")
    heads = work.keep(sets.join(alike.where("node = head").select("node"), "node"), "heads")
    keys = heads.select("node", "n", "ranked").mapInArrow(_index_rows(similarity), ", ".join(f"{c} long" for c in _KEY_COLUMNS))
    # The set with the fewest shingles of its own is the likeliest to link with many others.
    detail = F.struct("private", "n", "most").alias("detail")
    keys = work.keep(keys.select("key", "node", detail), "keys")

    def may_link(a: Column, b: Column) -> Column:
        return F.least(a["most"], b["most"]) * (100 + similarity) >= (a["n"] + b["n"]) * similarity

    def verify(pairs: DataFrame) -> DataFrame:
        a = heads.select(F.col("node").alias("a"), F.col("tokens").alias("a_tokens"), F.col("n").alias("a_n"))
        b = heads.select(F.col("node").alias("b"), F.col("tokens").alias("b_tokens"), F.col("n").alias("b_n"))
        both = pairs.join(a, "a").join(b, "b")
        both = both.withColumn("common", F.size(F.array_intersect("a_tokens", "b_tokens")))
        return both.where(F.col("common") * 100 >= (F.col("a_n") + F.col("b_n") - F.col("common")) * similarity)

    groups = components_by_keys(keys, verify, work, "join", may_link)
    # Members of a class link with each other if their own shingles are few, or through what the head links with.
    mutual = F.col("m") * 100 >= (F.col("n") * 2 - F.col("m")) * similarity
    linked = alike.join(groups.withColumnRenamed("node", "head"), "head", "left")
    linked = linked.where(F.col("component").isNotNull() | (mutual & (F.col("members") > 1)))
    linked = linked.select("node", F.coalesce("component", "head").alias("component"))

    own = F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("row_key"))
    rows = work.keep(
        rows.join(linked, "node", "left").withColumn("component", F.coalesce("component", own)), "grouped"
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    best = rows.groupBy("component").agg(first)
    keep = (F.col("row_key") == F.col("first.row_key")).alias("keep")
    return rows.join(best, "component").select(
        "doc_id", "row_key", "n_shingles", F.col("first.doc_id").alias("component_id"), keep
    )
