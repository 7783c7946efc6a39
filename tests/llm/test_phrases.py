"""Fixed phrases against a direct count of all runs of words."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import words
from tidewater.llm import phrases
from tidewater.llm.phrases import document_phrases, frequent_phrases
from tidewater.llm.tables import read_table

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
LOWER = {i: i + 32 for i in range(65, 91)}


def counted(rows, least, top):
    """The same phrases by counting every run of up to five words."""
    runs, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(own)
            runs[lang].update(tuple(own[i:j]) for i in range(len(own)) for j in range(i + 1, min(i + 5, len(own)) + 1))
    for lang, f in runs.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in phrases.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if q[i:j] != q and a >= f[q[i:j]]}
        found = []
        for p in phrases.keys() - inside:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


def table(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").withColumn("words", F.lit("clash")).withColumn("times", F.lit(1))


@pytest.mark.parametrize("counters", [1 << 16, 1 << 29])
def test_phrases_equal_a_direct_count(spark, counters):
    own = words(3, 12)
    texts = [" ".join(own[(i * k) % 12] + ",."[i % 2] * (i % 7 == 0) for i in range(300)) for k in (1, 5, 7, 11)]
    rows = [("en", texts[0]), ("en", texts[1].upper()), (None, texts[2]), ("und", texts[3]), ("fr", texts[0]), ("fr", texts[0])]
    rows += [("en", None), (None, ""), ("de", "one"), ("de", " \t\n.,"), ("en", "Été\tété  ÉTÉ été. " * 20), ("en", " ".join(words(1, 30_000)))]
    got = frequent_phrases(table(spark, rows), least=5, top=40, max_counters=counters).collect()
    assert sorted(tuple(r[c] for c in COLUMNS) for r in got) == sorted(counted(rows, 5, 40))
    assert {r.lang for r in got} == {"en", "und", "fr"}


def test_counts_past_64_bits_stay_exact(spark):
    rows = [("en", "left right " * 40_000), ("en", "x " * 300_000)]
    got = frequent_phrases(table(spark, rows), least=1000).collect()
    assert sorted(tuple(r[c] for c in COLUMNS) for r in got) == sorted(counted(rows, 1000, 2000))


def test_runs_are_added_up_over_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SEGMENT_TEXT_BYTES", 500)
    rows = [("en", "one two three four five six " * 4)] * 40
    docs = table(spark, rows).repartition(8).select("text", "lang", F.xxhash64("lang").alias("lang_key"))
    edges = phrases._edges(docs, 5, 5, 1 << 16).select("words", "times").collect()
    assert len(edges) == len({tuple(r.words) for r in edges}) == 6 + 6 + 3 + 1  # words, runs of five, shorter last runs, the language
    assert sum(r.times for r in edges if len(r.words) == 1) == sum(r.times for r in edges if not r.words) == 40 * 24


def test_empty_table(spark):
    assert frequent_phrases(table(spark, [])).count() == 0
    assert frequent_phrases(table(spark, [("en", None), (None, "")])).count() == 0


def test_documents_table(spark, data_root):
    rows = [tuple(r) for r in read_table(spark, f"{data_root}/sf0.001", "documents").select("lang", "text").collect()]
    got = [tuple(r[c] for c in COLUMNS) for r in document_phrases(spark, f"{data_root}/sf0.001").collect()]
    assert sorted(got) == sorted(counted(rows, 100, 2000))
