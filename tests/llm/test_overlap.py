"""Near duplicates, repeated passages and benchmark overlap against brute-force versions."""

import math
import re
from collections import defaultdict

import pytest

from tests.llm.rows import documents, odd_texts, words
from tidewater.llm import near_duplicates as nd
from tidewater.llm.components import connected_components
from tidewater.llm.contamination import PassageFinder, mark_passages
from tidewater.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def near_copies(n: int, seed: int = 0) -> list[str]:
    """Texts of one origin, each with a few words changed."""
    base, out = words(seed, 120), []
    for i in range(n):
        copy = list(base)
        for place in (7 * i % 120, 31 * i % 120)[: i % 3]:
            copy[place] = f"x{i}"
        out.append(" ".join(copy))
    return out


def shingles(text) -> set:
    found = WORD.findall((text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_force_components(rows, percent):
    sets = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            sets[doc_id].append(shingles(text))
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] < label[b] and any(s and t and 100 * len(s & t) >= percent * len(s | t) for s in sets[a] for t in sets[b]):
                    label[b], changed = label[a], True
    return label


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("block", [1000, 4])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, percent, block):
    monkeypatch.setattr(nd, "BUCKET_BLOCK", block)
    monkeypatch.setattr(nd, "GROUP_BLOCK", 600 * block)
    texts = [(i + 10, t) for i, t in enumerate(near_copies(25) + near_copies(5, 1) + near_copies(1, 2) * 6)] + odd_texts()
    got = nd.near_duplicates(documents(spark, texts), percent).collect()
    want = brute_force_components(texts, percent)
    assert len(got) == len(texts)
    for r in got:
        assert r.component_id == (want[r.doc_id] if r.doc_id is not None else None)
        assert r.kept == (r.component_id == r.doc_id)
    sizes = defaultdict(set)
    for doc_id, text in texts:
        sizes[doc_id].add(len(shingles(text)))
    assert all(r.n_shingles in sizes[r.doc_id] for r in got)


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_signatures_hardly_ever_reject_a_pair_at_the_limit(similarity):
    n, agree = nd.BANDS * nd.ROWS, similarity + (1 - similarity) / 4
    least = (0.25 + 0.75 * (similarity - nd.ESTIMATE_SLACK)) * n
    assert sum(math.comb(n, k) * agree**k * (1 - agree) ** (n - k) for k in range(math.ceil(least))) < 1e-6


def test_near_duplicates_of_nothing(spark):
    assert nd.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (103, 101), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}


def test_repeats_match_all_windows(spark):
    passage = words(50, 70)
    texts = [(i, " ".join(words(i, 40) + passage[i % 5 :] + words(i + 99, 30))) for i in range(12)]
    texts += [(20, " \n".join(passage[:49])), (21, " ".join(passage[10:60])), (22, texts[3][1])]
    texts += [(d + 30 if d is not None else None, t) for d, t in odd_texts()]
    first = {}
    for doc_id, text in texts:
        found = WORD.findall(text or "")
        for i in range(len(found) - 49):
            if doc_id is not None:
                key = tuple(found[i : i + 50])
                first[key] = min(first.get(key, doc_id), doc_id)
    want = []
    for doc_id, text in texts:
        found, gone = WORD.findall(text or ""), set()
        for i in range(len(found) - 49):
            if doc_id is not None and first[tuple(found[i : i + 50])] < doc_id:
                gone |= set(range(i, i + 50))
        want.append((doc_id, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)))
    got = [tuple(r) for r in remove_repeats(documents(spark, texts), filter_bits=1 << 16).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert remove_repeats(documents(spark, [])).count() == 0


@pytest.mark.parametrize("automaton_bytes", [2_000_000, 100])
def test_benchmark_overlap(spark, automaton_bytes):
    question, short = words(7, 25), words(8, 4)
    items = spark.createDataFrame(
        [(1, " ".join(question)), (2, " ".join(short)), (3, None), (4, ""), (None, " ".join(question[:12])), (5, " ".join(question[5:18]))],
        "item_id long, text string",
    )
    texts = [
        "start " + ", ".join(question[2:14]).upper() + "! end",
        " ".join(question[:9]),
        "é " + "-".join(short) + " é",
        *odd_texts(),
    ]
    docs = documents(spark, texts).withColumnRenamed("source", "overlap")
    found = mark_passages(docs, items, automaton_bytes=automaton_bytes)
    assert set(found.columns) == set(docs.columns)
    got = {r.doc_id: (r.text, r.overlap) for r in found.where("doc_id < 3 and text not in ('', 'one', ' \n\t ')").collect()}
    text, overlap = got[0]
    assert (overlap.n_words, overlap.n_hit, overlap["items"]) == (14, 12, [1])
    assert text[overlap.spans[0].start : overlap.spans[0].end] == ", ".join(question[2:14]).upper()
    assert got[1][1].n_hit == 0
    assert (got[2][1].n_hit, got[2][1]["items"]) == (4, [2])


def test_finder_reports_windows_inside_longer_ones():
    finder = PassageFinder([(1, "a b c"), (2, "b")], window=3)
    assert finder.find("x a b c b") == (5, [(1, 5)], {1, 2})
    assert PassageFinder([]).find("a b") == (2, [], set())
