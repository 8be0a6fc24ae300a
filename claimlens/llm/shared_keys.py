"""Find the keys that at least two nodes carry, when nearly all keys are carried by one.

Joins on shingles or substrings start from very many (key, node) entries of
which few matter. They travel here as packed arrays, one row per slice of
input and key range, and only entries with a shared key become rows. A key
that is common everywhere is recognised within each slice and leaves it as
finished entries plus a single mark, so no task gathers all entries of one key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.hashing import mix
from claimlens.llm.workspace import partitions

# Entries a task packs at a time.
SLICE_ENTRIES = 400_000
# Key ranges per shuffle partition; a task resolves one at a time.
_RANGES = 3

_PACKED = "bucket int, keys binary, nodes binary, runs binary, marks binary, shared_keys binary, shared_nodes binary"

Entries = tuple[np.ndarray, np.ndarray]


def _bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return ((values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _same_as_previous(*columns: np.ndarray) -> np.ndarray:
    same = np.ones(len(columns[0]), bool)
    same[:1] = False
    for column in columns:
        same[1:] &= column[1:] == column[:-1]
    return same


def split_shared(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct entries, and which of them have a key that another node carries too."""
    order = np.lexsort((nodes, keys)) if len(keys) else np.zeros(0, np.int64)
    keys, nodes = keys[order], nodes[order]
    fresh = ~_same_as_previous(keys, nodes)
    keys, nodes = keys[fresh], nodes[fresh]
    again = _same_as_previous(keys)
    return keys, nodes, again | np.append(again[1:], False)


def _pack(keys: np.ndarray, nodes: np.ndarray, buckets: int) -> pa.RecordBatch:
    keys, nodes, shared = split_shared(keys, nodes)
    marks = np.unique(keys[shared])
    mark_cuts = np.searchsorted(_bucket(marks, buckets), np.arange(buckets + 1))
    done_keys, done_nodes = keys[shared], nodes[shared]
    by_node = _bucket(mix(done_nodes), buckets)
    order = np.argsort(by_node, kind="stable")
    done_keys, done_nodes = done_keys[order], done_nodes[order]
    done_cuts = np.searchsorted(by_node[order], np.arange(buckets + 1))
    keys, nodes = keys[~shared], nodes[~shared]
    # Within a bucket the entries are grouped by node, which is then written once.
    bucket = _bucket(keys, buckets)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    rows = []
    for b in range(buckets):
        part = slice(cuts[b], cuts[b + 1])
        order = np.argsort(nodes[part])
        own, run_nodes = keys[part][order], nodes[part][order]
        starts = np.flatnonzero(~_same_as_previous(run_nodes))
        runs = np.diff(np.append(starts, len(own))).astype(np.uint32)
        mark, done = slice(mark_cuts[b], mark_cuts[b + 1]), slice(done_cuts[b], done_cuts[b + 1])
        arrays = (own, run_nodes[starts], runs, marks[mark], done_keys[done], done_nodes[done])
        if any(len(a) for a in arrays):
            rows.append((b, *(a.tobytes() for a in arrays)))
    columns = list(zip(*rows)) or [()] * 7
    return pa.record_batch(
        [pa.array(columns[0], pa.int32())] + [pa.array(c, pa.binary()) for c in columns[1:]],
        names=["bucket", "keys", "nodes", "runs", "marks", "shared_keys", "shared_nodes"],
    )


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in column)])


def _resolve(rows: pa.Table) -> pa.Table:
    """The entries of one bucket whose key is shared."""
    keys = _joined(rows["keys"], np.uint64)
    nodes = np.repeat(_joined(rows["nodes"], np.uint64), _joined(rows["runs"], np.uint32))
    keys, nodes, shared = split_shared(keys, nodes)
    marks = np.unique(_joined(rows["marks"], np.uint64))
    if len(marks):
        shared |= marks[np.minimum(np.searchsorted(marks, keys), len(marks) - 1)] == keys
    done_keys, done_nodes, _ = split_shared(_joined(rows["shared_keys"], np.uint64), _joined(rows["shared_nodes"], np.uint64))
    return pa.table(
        {
            "key": np.concatenate([keys[shared], done_keys]).view(np.int64),
            "node": np.concatenate([nodes[shared], done_nodes]).view(np.int64),
        }
    )


def shared_keys(rows: DataFrame, entries: Callable[[pa.RecordBatch], Iterator[Entries]]) -> DataFrame:
    """(key, node) rows for every key that at least two different nodes carry.

    ``entries`` turns a batch of rows into pairs of equally long arrays, keys
    and their nodes, both unsigned 64-bit. An entry may appear more than once
    in the result, when slices of the input repeat it.
    """
    buckets = _RANGES * partitions(rows.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Entries] = []
        for batch in batches:
            for keys, nodes in entries(batch):
                held.append((keys, nodes))
                if sum(len(k) for k, _ in held) >= SLICE_ENTRIES:
                    yield _pack(*map(np.concatenate, zip(*held)), buckets)
                    held = []
        if held:
            yield _pack(*map(np.concatenate, zip(*held)), buckets)

    packed = rows.mapInArrow(pack, _PACKED)
    return packed.groupBy(F.col("bucket")).applyInArrow(_resolve, "key long, node long")
