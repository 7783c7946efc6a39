"""Token alignment: groups, links and counts against a direct count over whole texts."""

import hashlib
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts
from tidewater.llm.alignment import (
    Aligner,
    align_tokens,
    document_alignments,
    pair_counts,
    read_pieces_model,
    score_links,
    shared_groups,
)
from tidewater.llm.tables import read_table, store
from tidewater.llm.tokens import BYTE_CHARACTERS, read_tokenizer


class Direct:
    """Encodes whole texts with both libraries and cuts them where tokens of both end."""

    def __init__(self):
        self.a = Tokenizer.from_str(read_tokenizer())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=read_pieces_model())

    def spell_b(self, i):
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(self, text):
        want = f" {text}".encode()
        if not text:
            return []
        sides = []
        for ids, spell in (
            (self.a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(map(BYTE_CHARACTERS.index, self.a.id_to_token(i)))),
            (self.b.encode(text), self.spell_b),
        ):
            spelt = [spell(i) for i in ids]
            if b"".join(spelt) != want:
                return []
            sides.append(list(zip(ids, np.cumsum([len(s) for s in spelt]).tolist(), strict=True)))
        ends = sorted({e for _, e in sides[0]} & {e for _, e in sides[1]})
        found = [([], []) for _ in ends]
        for k, side in enumerate(sides):
            for i, end in side:
                found[bisect_left(ends, end)][k].append(i)
        return found


@pytest.fixture(scope="module")
def direct():
    return Direct()


@pytest.fixture(scope="module")
def aligner():
    return Aligner(read_tokenizer(), read_pieces_model())


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def links(groups):
    return Counter(a << 20 | b for ids_a, ids_b in groups for a in ids_a for b in ids_b)


@given(st.lists(st.integers(1, 4), min_size=1, max_size=30), st.randoms())
def test_pointers_lead_to_the_end_of_each_group(sizes, random):
    ends_a = np.cumsum(sizes)
    cuts = sorted({*random.sample(range(1, ends_a[-1] + 1), random.randint(0, ends_a[-1])), int(ends_a[-1])})
    common = sorted(set(ends_a.tolist()) & set(cuts))
    groups_a, groups_b = shared_groups(ends_a, np.array(cuts))
    assert groups_a.tolist() == np.searchsorted(common, ends_a).tolist()
    assert groups_b.tolist() == np.searchsorted(common, cuts).tolist()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*"ab'sé1 .,\n\t\xa0　▁🎉\x00 <|>", "<|endoftext|>", "<s>", " the"]), max_size=30).map("".join), min_size=1, max_size=4))
def test_words_align_as_whole_texts(direct, aligner, texts):
    for _ in range(2):  # with new and with known words
        found, at = aligner.align(texts), 0
        for text, counts, groups, n in zip(texts, found.counts.tolist(), found.groups, found.n_pairs, strict=True):
            want = direct.groups(text)
            assert groups.decode() == written(want)
            assert dict(zip(found.pairs[at : at + n].tolist(), found.times[at : at + n].tolist(), strict=True)) == links(want)
            assert counts == [sum(len(a) for a, _ in want), sum(len(b) for _, b in want), len(want), sum(links(want).values())]
            at += n


def scores(direct, texts):
    """n_best and count_sum of each text, and its groups."""
    groups = [direct.groups(t) for t in texts]
    documents_with = Counter(pair for g in groups for pair in links(g))
    best = {}
    for pair, n in documents_with.items():
        best[pair >> 20] = max(n, best.get(pair >> 20, 0))
    for g in groups:
        own = links(g)
        yield sum(t for p, t in own.items() if documents_with[p] == best[p >> 20]), sum(t * documents_with[p] for p, t in own.items()), g


@pytest.mark.parametrize("common_pairs", [1, 1 << 20])
def test_links_are_scored_over_all_documents(spark, direct, common_pairs):
    texts = [*odd_texts(), (20, "one <|endoftext|> more"), (21, "▁ is not given back")]
    docs = documents(spark, texts).withColumn("pairs", F.lit("clash"))
    aligned = store(align_tokens(docs, read_tokenizer(), read_pieces_model()), "aligned")
    got = score_links(aligned, pair_counts(aligned), common_pairs).collect()
    want = [(i, written(g), n, s) for (i, _), (n, s, g) in zip(texts, scores(direct, [t for _, t in texts]), strict=True)]
    assert Counter((r.doc_id, r.groups, r.n_best, r.count_sum) for r in got) == Counter(want)


def test_empty_table(spark):
    aligned = align_tokens(documents(spark, []), read_tokenizer(), read_pieces_model())
    assert score_links(aligned, pair_counts(aligned)).count() == 0


def test_documents_table(spark, direct, data_root):
    rows = read_table(spark, f"{data_root}/sf0.001", "documents").select("doc_id", "text").collect()
    got = {r.doc_id: (r.n_best, r.count_sum, r.groups_sha256) for r in document_alignments(spark, f"{data_root}/sf0.001").collect()}
    want = scores(direct, [r.text for r in rows])
    assert got == {r.doc_id: (n, s, hashlib.sha256(written(g).encode()).hexdigest() if g else "") for r, (n, s, g) in zip(rows, want, strict=True)}
