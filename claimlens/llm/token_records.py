"""Token ids of documents as length-delimited binary records with an offset index.

A file is a sequence of records. Each frames one document's token ids:

    length    unsigned 64-bit, bytes of the ids
    check     unsigned 32-bit, masked CRC-32 of the length field
    ids       unsigned little-endian integers, 2 or 4 bytes each
    check     unsigned 32-bit, masked CRC-32 of the ids

A checksum is masked (rotated by 15 bits, plus a constant) so that the
checksum of data that itself holds checksums stays meaningful. The index is a
table with the place of every record; any subset of its rows, in any order,
can be read back, which is what shuffled training reads need.
"""

from __future__ import annotations

import itertools
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm.files import create_file, open_file
from claimlens.llm.hashing import text_slices
from claimlens.llm.workspace import Workspace, partitions

_MASK = 0xA282EAD8
_HEAD_BYTES, _TAIL_BYTES = 12, 4
# Distinct words whose ids a task remembers.
_REMEMBERED = 1_000_000
# New words encoded as one text.
_JOINED = 200
# Bytes of text encoded at a time.
_TEXT_BYTES = 4 << 20

_INDEX = "shard int, record int, doc_id long, file string, offset long, length long, id_bytes int"


def masked(checksum: int) -> int:
    return (((checksum >> 15) | (checksum << 17)) + _MASK) & 0xFFFFFFFF


def frame(ids: bytes) -> bytes:
    size = struct.pack("<Q", len(ids))
    return size + struct.pack("<I", masked(zlib.crc32(size))) + ids + struct.pack("<I", masked(zlib.crc32(ids)))


def unframe(record: bytes) -> bytes:
    """The ids of one record; a ValueError tells of damage."""
    if len(record) < _HEAD_BYTES + _TAIL_BYTES:
        raise ValueError("record is cut short")
    size, check = struct.unpack_from("<QI", record)
    if check != masked(zlib.crc32(record[:8])) or size != len(record) - _HEAD_BYTES - _TAIL_BYTES:
        raise ValueError("record length is damaged")
    ids = record[_HEAD_BYTES : -_TAIL_BYTES]
    if struct.unpack("<I", record[-_TAIL_BYTES :])[0] != masked(zlib.crc32(ids)):
        raise ValueError("record content is damaged")
    return ids


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    Byte-level tokenizers split a text before the space that starts a word, so
    its ids are those of its words in order. Only between two spaces, or a
    space and other white space, may a token reach across; texts with such
    gaps are encoded whole, and so are texts that hold an added token.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        starts = {i for token, i in tokenizer.get_vocab().items() if token.startswith("\u0120")}
        self._starts_word = np.isin(np.arange(tokenizer.get_vocab_size()), list(starts))
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._starts = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(itertools.chain.from_iterable(found), np.uint32)
        return ids, np.fromiter(map(len, found), np.int64, len(found))

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where each piece's ids are remembered, after learning the new ones."""
        if len(self._known) > _REMEMBERED:
            self._forget()
        new = list(dict.fromkeys(p for p in pieces if p not in self._known))
        # Words are encoded many at a time; the token that holds a word's space tells where it begins.
        words = [p for p in new if p[:1] == " " and p[1:2].strip()]
        others = [p for p in new if not (p[:1] == " " and p[1:2].strip())]
        joined = ["".join(words[i : i + _JOINED]) for i in range(0, len(words), _JOINED)]
        ids, _ = self._encode_all(joined)
        begins = np.flatnonzero(self._starts_word[ids]) if len(ids) else np.zeros(0, np.int64)
        other_ids, other_sizes = self._encode_all(others)
        sizes = np.concatenate([np.diff(np.append(begins, len(ids))), other_sizes])
        self._known.update(zip(words + others, range(len(self._known), len(self._known) + len(new))))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._ids = np.concatenate([self._ids, ids, other_ids])
        return np.fromiter(map(self._known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has (null counts as empty)."""
        texts = texts.fill_null("").cast(pa.large_string())
        marked = np.zeros(len(texts), bool)
        for token in self._added:
            marked |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(marked), "", texts), " ")
        limits = split.offsets.to_numpy() - split.offsets[0].as_py()
        words = split.flatten().dictionary_encode()
        place = words.indices.to_numpy()
        words = words.dictionary.to_pylist()
        first = np.zeros(len(place), bool)
        first[limits[:-1]] = True
        # A gap is wide where white space, or nothing, stands on both sides of a space.
        opens = np.array([not w[:1].strip() for w in words], bool)[place]
        closes = np.array([not w[-1:].strip() for w in words], bool)[place]
        empty = np.array([not w for w in words], bool)[place]
        wide = np.zeros(len(place), bool)
        wide[1:] = opens[1:] & closes[:-1] & ~(first[:-1] & empty[:-1]) & ~first[1:]
        whole = np.flatnonzero(np.add.reduceat(wide, limits[:-1]) | marked) if len(texts) else []

        alone = [words[i] for i in place[limits[:-1]]]
        known = self._places([" " + w for w in words] + alone)
        place = known[: len(words)][place]
        place[limits[:-1]] = known[len(words) :]
        sizes = self._sizes[place]
        ends = np.cumsum(sizes)
        ids = self._ids[np.repeat(self._starts[place] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        limits = np.concatenate([[0], ends])[limits]
        if len(whole) == 0:
            return ids, np.diff(limits)
        parts = [ids[a:b] for a, b in zip(limits[:-1], limits[1:])]
        for i in whole:
            parts[i] = self._encode_all([texts[int(i)].as_py()])[0]
        return np.concatenate(parts), np.array([len(p) for p in parts])


def _writer(tokenizer_file: str, folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; threads of the library's own would each hold on to memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_file)
        kind = np.dtype("<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        encoder = WordEncoder(tokenizer)
        shard, record, offset, uri, out = TaskContext.get().partitionId(), 0, 0, None, None
        for batch in batches:
            for part in text_slices(batch, size=_TEXT_BYTES):
                if out is None:
                    uri, out = create_file(folder, f"tokens-{shard:05d}", ".records")
                ids, counts = encoder.encode(part["text"])
                ids, ends = ids.astype(kind), np.cumsum(counts)
                end_mark, lengths = np.array([end_id], kind).tobytes(), []
                for a, b in zip(ends - counts, ends):
                    lengths.append(out.write(framed := frame(ids[a:b].tobytes() + end_mark)) or len(framed))
                ends = offset + np.cumsum(lengths)
                n = len(lengths)
                columns = [np.full(n, shard, np.int32), np.arange(record, record + n, dtype=np.int32), part["doc_id"]]
                columns += [[uri] * n, ends - lengths, lengths, np.full(n, kind.itemsize, np.int32)]
                record, offset = record + n, int(ends[-1])
                names = [c.split()[0] for c in _INDEX.split(", ")]
                yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)
        if out is not None:
            out.close()

    return run


def write_token_records(docs: DataFrame, work: Workspace, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the ids of every text, followed by end_id, in ascending doc_id order; return the offset index.

    ``docs`` needs columns doc_id and text; others are ignored. A null text is
    written as an empty one, null ids come first, and rows that share an id
    are ordered by a hash of their text. Each partition of the id range
    becomes a file; shard and record number the files and their records in
    order. The files lie beside the index in the workspace.
    """
    order = ["doc_id", F.xxhash64("text")]
    ranged = docs.select("doc_id", "text").repartitionByRange(partitions(docs.sparkSession), *order)
    writer = _writer(tokenizer_file, f"{work.path}/records", end_id)
    return work.keep(ranged.sortWithinPartitions(*order).mapInArrow(writer, _INDEX), "index")


def _read(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The ids of each record that the index rows name."""
    uri, source = None, None
    columns = (batch[c].to_pylist() for c in ("file", "offset", "length", "id_bytes"))
    ahead, start = b"", 0
    for file, offset, length, width in zip(*columns):
        if file != uri:
            uri, source, ahead, start = file, open_file(file), b"", 0
        if not start <= offset <= offset + length <= start + len(ahead):
            source.seek(offset)
            ahead, start = source.read(max(length, 1 << 20)), offset
        yield np.frombuffer(unframe(ahead[offset - start : offset - start + length]), f"<u{width}")


def _with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            ids = pa.array([x.astype(np.int32) for x in _read(part)], pa.list_(pa.int32()))
            yield pa.record_batch([*part.columns, ids], names=[*part.schema.names, "ids"])


def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(x), zlib.crc32(x.astype("<u4").tobytes())) for x in _read(batch)]
        n, crc = (pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), ())))
        yield pa.record_batch([*batch.columns, n, crc], names=[*batch.schema.names, "n_tokens", "ids_crc32"])


def read_token_records(index: DataFrame) -> DataFrame:
    """The index rows with their ids, an array of int, read from the record files."""
    return index.mapInArrow(_with_ids, f"{_INDEX}, ids array<int>")


def token_digests(index: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every record, read from the record files.

    start is the number of ids in all records before it; ids_crc32 is the
    CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    read = index.mapInArrow(_with_digests, f"{_INDEX}, n_tokens long, ids_crc32 long")
    within = Window.partitionBy("shard").orderBy("record").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    read = read.withColumn("until", F.sum("n_tokens").over(within))
    # One row per file, so a single window can number them.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = read.groupBy("shard").agg(F.max("until").alias("size"))
    shards = shards.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("until") - F.col("n_tokens")).alias("start")
    return read.join(shards, "shard").select("doc_id", start, "n_tokens", "ids_crc32")
