"""The exact similarity join against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts, words
from tidewater.llm import similarity_join
from tidewater.llm.similarity_join import similar_document_components, similar_documents
from tidewater.llm.tables import read_table, store, with_ids

LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def compared(texts, percent):
    """doc_id -> (set size, smallest doc_id that links reach), from all pairs."""
    sets = {doc_id: shingles(text) for doc_id, text in texts}
    label = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {doc_id: (len(s), label[doc_id]) for doc_id, s in sets.items()}


def variants(seed, n, size, edits):
    """Copies of one made-up text, each with some words changed."""
    rng, base = random.Random(seed), words(seed, size)
    for i in range(n):
        own = list(base)
        for _ in range(rng.randint(0, edits)):
            own[rng.randrange(size)] = f"new{i}{rng.random()}"
        yield " ".join(own)


@pytest.mark.parametrize("part_shingles", [600_000, 800])
def test_no_link_is_missed(spark, monkeypatch, part_shingles):
    monkeypatch.setattr(similarity_join, "PART_SHINGLES", part_shingles)
    passage = " ".join(words(99, 60))
    texts = [*variants(1, 40, 100, 4), *variants(2, 30, 60, 3), *variants(3, 30, 12, 1)]
    texts += [f"{passage} {' '.join(words(200 + i, 20))}" for i in range(20)] + [" ".join(words(300 + i, 50)) for i in range(20)]
    texts = [(1000 - i, t) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, texts)).collect()}
    assert got == compared(texts, 80)


def test_odd_rows(spark):
    docs = documents(spark, odd_texts()).withColumn("group", F.lit("clash")).withColumn("n", F.lit(1))
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect()), key=str)
    size = len(shingles(dict(odd_texts())[5]))
    want = [(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 3), (4, 1, 3), (4, 1, 3), (None, 1, None), (5, size, 5), (6, size + 1, 5)]
    assert got == sorted(want, key=str)
    assert similar_documents(documents(spark, [])).count() == 0


def test_id_filter_keeps_every_wanted_row(spark):
    docs = store(documents(spark, [*((i, "x") for i in range(3000)), (None, "x")]), "docs")
    ids = docs.where("doc_id % 7 = 0").select("doc_id")
    kept = {r.doc_id for r in with_ids(docs, ids).collect()}
    assert kept >= set(range(0, 3000, 7)) and len(kept) < 500
    assert len({r.doc_id for r in with_ids(docs, ids, bits=1 << 16).collect()} - kept) < 50


def test_documents_table(spark, data_root):
    rows = [tuple(r) for r in read_table(spark, f"{data_root}/sf0.001", "documents").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_document_components(spark, f"{data_root}/sf0.001").collect()}
    assert got == compared(rows, 80)
