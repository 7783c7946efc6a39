"""Token files and packing: exact round trips against direct encoding."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts, words
from tidewater.llm.elias_fano import EliasFano
from tidewater.llm.packing import HarmonicPacker, Piece, cut, pack
from tidewater.llm.token_files import read_token_files, write_token_files
from tidewater.llm.tokens import TokenEncoder, read_tokenizer
from tidewater.workspace import run_folder


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer()


def direct(tokenizer_json, text):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@given(st.lists(st.integers(0, 2**40), max_size=600))
def test_elias_fano_gives_back_every_value(values):
    values.sort()
    packed = EliasFano.of(np.array(values, np.uint64))
    assert packed.all().tolist() == values
    assert [packed[i] for i in range(len(values))] == values


def test_elias_fano_is_smaller_than_a_table():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 2000, 10_000))
    packed = EliasFano.of(ends)
    assert len(packed.low) + len(packed.high) + len(packed.select) < 2 * len(ends)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'sé1 .,\n\t\x00 <|>"), max_size=40), max_size=5))
def test_words_encode_as_whole_texts(tokenizer_json, texts):
    encoder = TokenEncoder(tokenizer_json)
    for _ in range(2):  # with new and with known words
        assert [ids.tolist() for ids in encoder.encode(texts)] == [direct(tokenizer_json, t) for t in texts]


def test_token_files_round_trip(spark, tokenizer_json):
    texts = odd_texts() + [(100 + i, " ".join(words(i, 40))) for i in range(60)] + [(-5, "first of all")]
    path = run_folder(spark, "tokens")
    write_token_files(documents(spark, texts).withColumn("start", F.lit("clash")), path, tokenizer_json, block_tokens=500)
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, path).collect()]
    want, start = [], 0
    for doc_id, text in sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = direct(tokenizer_json, text)
        want.append((doc_id, start, ids))
        start += len(ids)
    assert sorted(got, key=lambda r: r[1]) == want


def test_empty_token_files(spark, tokenizer_json):
    path = run_folder(spark, "tokens")
    write_token_files(documents(spark, []), path, tokenizer_json)
    assert read_token_files(spark, path).count() == 0


@given(st.lists(st.integers(1, 5000), max_size=80))
def test_packer_keeps_every_token_and_the_capacity(lengths):
    packer, out = HarmonicPacker(), []
    for doc_id, n in enumerate(lengths):
        start = 0
        for size in cut(n):
            out += packer.add(Piece(doc_id, start, np.arange(start, start + size), n))
            start += size
        assert start == n
    out += packer.finish()
    assert all(sum(len(p.ids) for p in pieces) <= 1024 for pieces in out)
    assert sum(len(p.ids) for pieces in out for p in pieces) == sum(lengths)


def test_packed_pieces_make_up_the_documents(spark, tokenizer_json):
    texts = [t for t in odd_texts() if t[0] not in (4, None)] + [(100 + i, " ".join(words(i, 300))) for i in range(50)]
    rows = pack(documents(spark, texts), tokenizer_json).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        by_doc[r.doc_id] = by_doc.get(r.doc_id, b"") + bytes(r.ids)
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    want = {d: np.array(direct(tokenizer_json, t), "<u4").tobytes() for d, t in texts}
    assert {d: zlib.crc32(x) for d, x in by_doc.items()} == {d: zlib.crc32(x) for d, x in want.items()}
    padding = sum(1024 - n for n in by_sequence.values() if n & (n - 1))
    assert padding < 0.05 * sum(by_sequence.values())
    assert pack(documents(spark, []), tokenizer_json).count() == 0
