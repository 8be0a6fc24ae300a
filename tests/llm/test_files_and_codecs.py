"""Token records, web archives and SentencePiece: round trips, damage and odd texts."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_file_format
from tokenizers import Tokenizer

from claimlens.llm import sentencepiece_codec, token_records, warc
from claimlens.llm.workspace import Workspace

TEXTS = [None, "", " ", "  two  gaps \n \n x", "it's a <|endoftext|> mark", "Über çok 漢字 🙂", "a\tb\r\nc ", "word " * 3000, "same", "same"]


def test_token_records_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(i * 3 % 10, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, shard string")
    index = token_records.write_token_records(docs, Workspace(spark, "test"), path, 2)
    tokenizer = Tokenizer.from_file(path)
    start, by_id = 0, dict(zip([i * 3 % 10 for i in range(10)], TEXTS))
    ids = {r.doc_id: r.ids for r in token_records.read_token_records(index.orderBy("length")).collect()}
    for row in token_records.token_digests(index).orderBy("doc_id").collect():
        want = [*tokenizer.encode(by_id[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert ids[row.doc_id] == want
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)


def test_damaged_records_are_reported():
    record = token_records.frame(b"12345678")
    assert token_records.unframe(record) == b"12345678"
    for place in range(len(record)):
        with pytest.raises(ValueError):
            token_records.unframe(record[:place] + bytes([record[place] ^ 1]) + record[place + 1 :])
    with pytest.raises(ValueError):
        token_records.unframe(record[:-1])


@pytest.mark.parametrize("block_bytes", [300, 4 << 20])
def test_archives_hold_every_page(spark, block_bytes):
    inner = warc.record("http://inner.example", 99, b"made-up payload", False, None).decode("latin-1")
    html = [None, "", "<p>one</p>", "<p>one</p>", "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello", inner, "é" * 3000, "<p>one</p>"]
    rows = [(7 - i, f"http://example.org/{i}", h, 0) for i, h in enumerate(html)] + [(5, "http://example.org/2", "<p>one</p>", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, size int")
    work = Workspace(spark, "test")
    found = warc.read_warc(warc.write_warc(pages, work), work, block_bytes).collect()
    payloads = {page: (h or "").encode() for page, _, h, _ in rows}
    assert sorted(r.page_id for r in found) == sorted(r[0] for r in rows)
    first = {}
    for page in sorted(payloads):
        first.setdefault(payloads[page], page)
    for row in found:
        payload = payloads[row.page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if row.record_type == "response":
            assert row.payload == payload and first[payload] == row.page_id and row.refers_to is None
        else:
            assert row.refers_to == first[payload]
    assert sum(r.record_type == "response" for r in found) == len(first)


def test_gzip_magic_inside_a_payload_is_no_record(spark, tmp_path):
    # A record stored without compression, so that the archive holds the inner record's bytes as they are.
    inner = warc.record("http://inner.example", 99, b"made-up payload", False, None)
    body = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(inner) + inner
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: x\r\nWARC-Target-URI: u\r\nPage-ID: 1\r\nWARC-Payload-Digest: sha1:{warc.digest(inner)}\r\nContent-Length: {len(body)}"
    packer = zlib.compressobj(0, zlib.DEFLATED, 31)
    outer = packer.compress(head.encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()
    archive = outer + warc.record("v", 2, b"next", False, None)
    assert archive.count(b"\x1f\x8b\x08") == 3
    (tmp_path / "a.warc.gz").write_bytes(archive)
    files = spark.createDataFrame([(f"file://{tmp_path}/a.warc.gz", len(archive))], "file string, size long")
    for block_bytes in (64, 1 << 20):
        found = warc.read_warc(files, Workspace(spark, "test"), block_bytes).collect()
        assert sorted(r.page_id for r in found) == [1, 2]


PIECE_TEXTS = [t for t in TEXTS if t != ""] + ["The quick brown fox, " * 40 + "漢字" * 30, "nospaceatall" * 60]


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(piece_file):
    """A unigram model over the pieces of the file; its scores are made up for the test."""
    with open(piece_file, "rb") as source:
        made = model_file_format.ModelProto.FromString(source.read())
    made.trainer_spec.model_type = 1
    for rank, piece in enumerate(made.pieces):
        if piece.type == 1:
            piece.score = -math.log(rank + 1)
    return made.SerializeToString()


def test_merged_pieces_equal_the_library_with_the_unchanged_file(spark, piece_file):
    texts = [*PIECE_TEXTS, "漢字かな交じり文、" * 50, "wide    gaps   " * 40, "ab\u0378\u0379" * 90]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    processor = SentencePieceProcessor(model_file=piece_file)
    model = sentencepiece_codec.load_model(piece_file)
    for chunk in (7, 120, 50_000):
        encoded = sentencepiece_codec.encode(docs, model, Workspace(spark, "test"), chunk, round_trip="same")
        rows = sentencepiece_codec.decode(encoded, model).collect()
        assert len(rows) == len(texts) and all(r.same for r in rows)
        for row in rows:
            assert row.ids == processor.encode(row.text or "")
            assert row.decoded == (row.text or "")


def test_long_texts_are_cut_between_words(piece_file):
    limits = sentencepiece_codec.MergeLimits(sentencepiece_codec.load_model(piece_file))
    text = "▁some▁words" * 100
    starts = limits.starts(text, 50)
    assert len(starts) > 15 and all(text[s] == "▁" for s in starts)


def test_pieces_equal_the_library_and_decode(spark, model):
    texts = PIECE_TEXTS
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, chunk string")
    processor = SentencePieceProcessor(model_proto=model)
    score = lambda ids: sum(processor.get_score(i) for i in ids if not processor.is_byte(i))
    for chunk in (120, 50_000):
        encoded = sentencepiece_codec.encode(docs, model, Workspace(spark, "test"), chunk)
        for row in sentencepiece_codec.decode(encoded, model).collect():
            want = processor.encode(row.text or "")
            assert row.decoded == (row.text or "")
            assert row.ids == want if chunk > 120 else score(row.ids) == pytest.approx(score(want), abs=0.01)


def test_chunk_matrices_combine_associatively(model):
    lattice = sentencepiece_codec.Lattice(model)
    text = "▁the▁international▁community▁of▁unbelievable▁things" * 12
    cuts = range(0, len(text), 100)
    parts = [lattice.transfer(text[c : c + 100 + lattice.reach - 1], min(100, len(text) - c)) for c in cuts]
    whole = lattice.transfer(text, len(text))
    left, right = parts[0], parts[-1]
    for part in parts[1:]:
        left = sentencepiece_codec.combine(left, part)
    for part in reversed(parts[:-1]):
        right = sentencepiece_codec.combine(part, right)
    assert left[0, 0] == pytest.approx(whole[0, 0]) == pytest.approx(right[0, 0])
