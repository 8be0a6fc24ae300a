"""SentencePiece encoding and decoding, with very long documents split over tasks.

A BPE model merges neighbouring pieces, and every merge makes a piece of the
model. Where no piece holds the two characters beside each other, no merge
reaches across, so a text cut there has the ids of its parts in a row. A
stretch without such a place, however long, stays in one chunk.

In a unigram model the best segmentation of a text is the path of pieces with
the highest total score. A piece may reach across the border of two chunks, so
a chunk is summed up by a matrix: the best score from each possible entry
(characters already taken by the piece before) to each possible exit
(characters taken from the next chunk). Matrices combine associatively under
maximum and plus. Once the state at every border is known, each chunk is
segmented on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_file_format

from claimlens.llm.workspace import Workspace, partitions

# Characters of a chunk; longer documents are split.
CHUNK = 50_000
_NORMAL, _USER_DEFINED, _UNUSED, _BPE = 1, 4, 5, 2
_UNKNOWN_PENALTY = 10.0
_BATCH = 50


def load_model(path: str) -> bytes:
    """The piece file at path."""
    with open(path, "rb") as source:
        return source.read()


def is_bpe(model: bytes) -> bool:
    return model_file_format.ModelProto.FromString(model).trainer_spec.model_type == _BPE


def _without_normaliser(model: bytes) -> SentencePieceProcessor:
    """A processor for text that is already normalised."""
    plain = model_file_format.ModelProto.FromString(model)
    plain.normalizer_spec.Clear()
    plain.normalizer_spec.name = "identity"
    plain.normalizer_spec.add_dummy_prefix = False
    plain.normalizer_spec.remove_extra_whitespaces = False
    plain.normalizer_spec.escape_whitespaces = False
    return SentencePieceProcessor(model_proto=plain.SerializeToString())


class Lattice:
    """All pieces of a model, to score the ways through a chunk."""

    def __init__(self, model: bytes):
        pieces = [p for p in model_file_format.ModelProto.FromString(model).pieces if p.type in (_NORMAL, _USER_DEFINED)]
        self.reach = max((len(p.piece) for p in pieces), default=1)
        self._unknown = min((p.score for p in pieces), default=0.0) - _UNKNOWN_PENALTY
        self._found = ahocorasick.Automaton()
        for p in pieces:
            self._found.add_word(p.piece, (len(p.piece), p.score))
        self._found.make_automaton()

    def _arrivals(self, text: str) -> Iterator[tuple[int, list[tuple[int, float]]]]:
        """For every end position the lengths and scores of the pieces that end there."""
        position, held = 1, []
        for end, piece in self._found.iter(text):
            while position <= end:
                yield position, held if held and held[-1][0] == 1 else [*held, (1, self._unknown)]
                position, held = position + 1, []
            held.append(piece)
        while position <= len(text):
            yield position, held if held and held[-1][0] == 1 else [*held, (1, self._unknown)]
            position, held = position + 1, []

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores from entry i to exit size + j; text holds the chunk of this size and what follows it.

        The paths from all entries soon run together. From there on one path
        is followed and the others keep their distance to it.
        """
        reach = self.reach
        best = np.full((len(text) + 1, reach), -np.inf)
        entries = min(reach, len(text) + 1)
        best[np.arange(entries), np.arange(entries)] = 0.0
        line: list[float] | None = None
        apart = np.zeros(reach)
        for end, arrivals in self._arrivals(text):
            if line is None:
                for length, score in arrivals:
                    if end - length < size:
                        np.maximum(best[end], best[end - length] + score, out=best[end])
                if end % 64 == 0 and end >= 2 * reach and end + reach < size:
                    window = best[end - reach + 1 : end + 1]
                    gaps = window - window[:, :1]
                    if np.isfinite(gaps).all() and np.abs(gaps - gaps[0]).max() < 1e-9:
                        apart, line = gaps[0], [*best[: end + 1, 0].tolist(), *[-math.inf] * (len(text) - end)]
            else:
                top = line[end]
                for length, score in arrivals:
                    if end - length < size and (value := line[end - length] + score) > top:
                        top = value
                line[end] = top
        out = np.full((reach, reach), -np.inf)
        exits = len(text) + 1 - size
        ends = best[size:] if line is None else np.array(line[size:])[:, None] + apart
        out[:, : min(exits, reach)] = ends[:reach].T
        return out


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix of two chunks in a row: maximum over the state between them."""
    return (a[:, :, None] + b[None, :, :]).max(1)


def border_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at every border of the best path from the start of the first chunk to the end of the last."""
    levels = [matrices]
    while len(levels[-1]) > 1:
        row = levels[-1]
        levels.append([combine(*row[i : i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)])
    states = [0, 0]
    for row in reversed(levels[:-1]):
        finer = [states[0]]
        for i in range(0, len(row), 2):
            if i + 1 < len(row):
                finer.append(int(np.argmax(row[i][finer[-1]] + row[i + 1][:, states[i // 2 + 1]])))
            finer.append(states[i // 2 + 1])
        states = finer
    return states


class MergeLimits:
    """Finds the places of a text that no merge of a BPE model reaches across."""

    def __init__(self, model: bytes):
        pieces = model_file_format.ModelProto.FromString(model).pieces
        pieces = [p.piece for p in pieces if p.type in (_NORMAL, _USER_DEFINED, _UNUSED)]
        self._joined = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        self._known = {p for p in pieces if len(p) == 1}

    def _parts(self, pair: str) -> bool:
        # Unknown characters in a row may share one id, so they stay together.
        return pair not in self._joined and (pair[0] in self._known or pair[1] in self._known)

    def starts(self, text: str, chunk: int) -> list[int]:
        """Where the chunks of text begin; each has at least ``chunk`` characters, but for the last one."""
        found, place = [0] if text else [], chunk
        while place < len(text):
            if self._parts(text[place - 1 : place + 1]):
                found.append(place)
                place += chunk
            else:
                place += 1
        return found


_CHUNKS = "row_key long, chunk int, size int, body string"


def _merge_chunks(model: bytes, chunk: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, limits = SentencePieceProcessor(model_proto=model), MergeLimits(model)
        for batch in batches:
            for key, text in zip(batch["row_key"], batch["text"]):
                text = processor.normalize(text.as_py())
                starts = limits.starts(text, chunk)
                bodies = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]
                yield pa.record_batch(
                    [
                        pa.array([key.as_py()] * len(starts), pa.int64()),
                        pa.array(range(len(starts)), pa.int32()),
                        pa.array(map(len, bodies), pa.int32()),
                        pa.array(bodies, pa.string()),
                    ],
                    names=[c.split()[0] for c in _CHUNKS.split(", ")],
                )

    return run


def _chunks(model: bytes, chunk: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, reach = SentencePieceProcessor(model_proto=model), Lattice(model).reach
        for batch in batches:
            for key, text in zip(batch["row_key"], batch["text"]):
                text = processor.normalize(text.as_py())
                starts = range(0, len(text), chunk)
                yield pa.record_batch(
                    [
                        pa.array([key.as_py()] * len(starts), pa.int64()),
                        pa.array(range(len(starts)), pa.int32()),
                        pa.array([min(chunk, len(text) - s) for s in starts], pa.int32()),
                        pa.array([text[s : s + chunk + reach - 1] for s in starts], pa.string()),
                    ],
                    names=[c.split()[0] for c in _CHUNKS.split(", ")],
                )

    return run


def _transfers(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model)
        for batch in batches:
            found = [lattice.transfer(b, n).tobytes() for b, n in zip(batch["body"].to_pylist(), batch["size"].to_pylist())]
            yield pa.record_batch([batch["row_key"], batch["chunk"], pa.array(found, pa.binary())], names=["row_key", "chunk", "matrix"])

    return run


def _borders(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("chunk")
    matrices = [np.frombuffer(m.as_buffer()) for m in rows["matrix"]]
    reach = math.isqrt(len(matrices[0]))
    states = border_states([m.reshape(reach, reach) for m in matrices])
    columns = {"row_key": rows["row_key"], "chunk": rows["chunk"]}
    return pa.table(columns | {"entry": pa.array(states[:-1], pa.int32()), "exit": pa.array(states[1:], pa.int32())})


def _segments(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _without_normaliser(model)
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("body", "size", "entry", "exit"))
            ids = [processor.encode(body[entry : size + leave]) for body, size, entry, leave in zip(*columns)]
            yield pa.record_batch([batch["row_key"], batch["chunk"], pa.array(ids, pa.list_(pa.int32()))], names=["row_key", "chunk", "ids"])

    return run


def encode(docs: DataFrame, model: bytes, work: Workspace, chunk: int = CHUNK, round_trip: str | None = None) -> DataFrame:
    """All columns of docs and ``ids``, the piece ids of the text (an array of int).

    Null and empty texts have no ids. Documents of more than ``chunk``
    characters are segmented in chunks. Their ids are those of the whole text;
    only where two segmentations of a unigram model tie at a border, either
    may be taken. With ``round_trip``, a column of that name tells whether the
    ids decode to the text; they are decoded where they are made. Columns of
    docs that have the names of new ones are replaced.
    """
    docs = docs.drop("ids", *([round_trip] if round_trip else []))

    @F.arrow_udf("struct<ids: array<int>, same: boolean>")
    def encode_whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for texts in batches:
            found, same = [pa.array([], pa.list_(pa.int32()))], []
            for start in range(0, len(texts), _BATCH):
                part = texts.slice(start, _BATCH).fill_null("").to_pylist()
                ids = processor.encode(part, num_threads=1)
                found.append(pa.array(ids, pa.list_(pa.int32())))
                same += [a == b for a, b in zip(processor.decode(ids), part)] if round_trip else [None] * len(part)
            yield pa.StructArray.from_arrays([pa.concat_arrays(found), pa.array(same, pa.bool_())], ["ids", "same"])

    flag = lambda same: [same.alias(round_trip)] if round_trip else []
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    whole = docs.where(~is_long).withColumn("_found", encode_whole("text"))
    whole = whole.select(*docs.columns, "_found.ids", *flag(F.col("_found.same")))
    longer = docs.where(is_long).withColumn("_row_key", F.xxhash64("text"))
    texts = longer.select(F.col("_row_key").alias("row_key"), "text").dropDuplicates(["row_key"])
    spread = partitions(docs.sparkSession)
    merges = is_bpe(model)
    cut = _merge_chunks(model, chunk) if merges else _chunks(model, chunk)
    chunks = work.keep(texts.mapInArrow(cut, _CHUNKS).repartition(spread, "row_key", "chunk"), "chunks")
    if merges:
        bordered = chunks.withColumns({"entry": F.lit(0), "exit": F.lit(0)})
    else:
        matrices = chunks.mapInArrow(_transfers(model), "row_key long, chunk int, matrix binary")
        borders = matrices.groupBy("row_key").applyInArrow(_borders, "row_key long, chunk int, entry int, exit int")
        bordered = chunks.join(borders, ["row_key", "chunk"])
    segments = bordered.mapInArrow(_segments(model), "row_key long, chunk int, ids array<int>")
    parts = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    joined = segments.groupBy("row_key").agg(F.flatten(parts["ids"]).alias("_ids")).withColumnRenamed("row_key", "_row_key")
    longer = longer.join(joined, "_row_key", "left")
    # A piece file may turn a blank text into no pieces at all.
    longer = longer.select(*docs.columns, F.coalesce("_ids", F.array().cast("array<int>")).alias("ids"))
    if round_trip:
        decoded = decode(longer, model, "_decoded")
        longer = decoded.select(*docs.columns, "ids", *flag(F.col("_decoded") == F.col("text")))
    return whole.unionByName(longer)


def decode(rows: DataFrame, model: bytes, column: str = "decoded") -> DataFrame:
    """All columns of rows and the text of their ``ids``. Null ids give an empty text."""

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for ids in batches:
            found = [pa.array([], pa.string())]
            for start in range(0, len(ids), _BATCH):
                part = [x or [] for x in ids.slice(start, _BATCH).to_pylist()]
                found.append(pa.array(processor.decode(part), pa.string()))
            yield pa.concat_arrays(found)

    return rows.withColumn(column, decode_ids("ids"))
