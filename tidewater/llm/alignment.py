"""Align the tokens of two tokenizers, text by text, and count which ids go together.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, a group ends, and all tokens of a group belong together. Groups are
found by pointer jumping: every token points to the token that overlaps it and
reaches farthest right, and following the pointers in doubling steps takes all
tokens of a group to its last one.

Neither tokenizer joins bytes across the start of a word, so a text's groups
are those of its words in turn, and each different word is aligned once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table, store
from tidewater.llm.tokens import BYTE_CHARACTERS, KnownWords, RaggedIds, TokenEncoder, read_tokenizer, split_words
from tidewater.llm.words import slices

#: Counts of this many pairs, the most frequent ones, go to every task (16 bytes each); the rest are joined.
COMMON_PAIRS = 1 << 20

_SPACE_MARK = "▁"
#: A pair is stored as ``a << PAIR_BITS | b``.
PAIR_BITS = 20
_ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
)


def read_pieces_model(path: str | None = None) -> bytes:
    """The second tokenizer's model; default: the 32k BPE with byte fallback in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def shared_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every token of two tokenizers over the same bytes, given where each token ends."""
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    # A token points to the other tokenizer's token over its last byte; where both end there, the first tokenizer's is last.
    target = np.concatenate((np.where(ends_b[over_a] > ends_a, n + over_a, np.arange(n)), over_b))
    while True:
        farther = target[target]
        if (farther == target).all():
            break
        target = farther
    is_last = np.zeros(n + 1, np.int64)
    is_last[target + 1] = 1
    groups = np.cumsum(is_last)[target]
    return groups[:n], groups[n:]


def _distinct(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's different ids and how often it has them, by group."""
    keys, times = np.unique(groups << PAIR_BITS | ids, return_counts=True)
    return keys >> PAIR_BITS, keys & ((1 << PAIR_BITS) - 1), times


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of these lengths."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], np.cumsum(lengths)))])


def _write_groups(ids: tuple[np.ndarray, np.ndarray], groups: tuple[np.ndarray, np.ndarray], digits: RaggedIds) -> tuple[np.ndarray, np.ndarray]:
    """Text ``a1,a2|b1;`` of all groups in turn, and the length of each group's."""
    side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
    all_ids, all_groups = np.concatenate(ids), np.concatenate(groups)
    order = np.argsort(2 * all_groups + side, kind="stable")
    side, all_ids, all_groups = side[order], all_ids[order], all_groups[order]
    text = digits.take(all_ids)
    lengths = digits.lengths[all_ids]
    mark = np.full(len(order), ord(","), np.uint8)
    last_of_side = np.append((side[1:] != side[:-1]) | (all_groups[1:] != all_groups[:-1]), True)[: len(order)]
    mark[last_of_side] = np.where(side[last_of_side] == 0, ord("|"), ord(";"))
    text[np.cumsum(lengths) - 1] = mark
    return text, np.bincount(all_groups, lengths).astype(np.int64)


class Alignment(NamedTuple):
    """Alignments of several texts; runs of ``groups``, ``pairs`` and ``times`` lie one after another."""

    counts: np.ndarray  # a row each: tokens of the first and second tokenizer, groups, links
    groups: list[bytes]
    pairs: np.ndarray
    times: np.ndarray
    n_pairs: np.ndarray


class Aligner:
    """Aligns texts and keeps the alignments of the words it has seen."""

    def __init__(self, tokenizer_json: str, pieces_model: bytes) -> None:
        self._a = TokenEncoder(tokenizer_json, special_as_text=True)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        if any(_SPACE_MARK in p.lstrip(_SPACE_MARK) or "\n" in p for p in pieces):
            raise ValueError("a tokenizer whose pieces run across the start of a word cannot be aligned word by word")
        byte_of = {c: i for i, c in enumerate(BYTE_CHARACTERS)}
        spelt_a = [bytes(byte_of.get(c, 0) for c in self._a.spelling(i)) for i in range(self._a.vocabulary)]
        spelt_b = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(_SPACE_MARK, " ").encode() for i, p in enumerate(pieces)
        ]
        self._space = self._b.piece_to_id(_SPACE_MARK)
        self._bytes = tuple(_table(spelt) for spelt in (spelt_a, spelt_b))
        self._digits = _table([b"%d," % i for i in range(max(len(spelt_a), len(spelt_b)))])
        self._words = KnownWords()
        self._text, self._pairs, self._times = RaggedIds(np.uint8), RaggedIds(np.int64), RaggedIds(np.int64)
        self._counts = np.zeros((0, 5), np.int64)  # the last column marks words whose bytes do not come back

    def _pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the second tokenizer, which puts a space before what it encodes."""
        found = self._b.encode([w.removeprefix(" ") for w in words], num_threads=1)
        found = [[self._space] if w == " " else ids if w[:1] == " " else ids[1:] for w, ids in zip(words, found, strict=True)]
        return np.array([i for ids in found for i in ids], np.int64), np.array([len(ids) for ids in found], np.int64)

    def _learn(self, words: list[str]) -> None:
        encoded = [w.encode() for w in words]
        sizes = np.array([len(w) for w in encoded])
        sides = [self._a.encode_words(words), self._pieces(words)]
        same = np.ones(len(words), bool)
        for table, (ids, lengths) in zip(self._bytes, sides, strict=True):
            same &= _sums(table.lengths[ids], lengths) == sizes
        for table, (ids, lengths) in zip(self._bytes, sides, strict=True):
            spelt = table.take(ids[np.repeat(same, lengths)])
            unequal = spelt != np.frombuffer(b"".join(w for w, ok in zip(encoded, same, strict=True) if ok), np.uint8)
            same[np.flatnonzero(same)[_sums(unequal, sizes[same]) > 0]] = False
        sides = [(ids[np.repeat(same, lengths)].astype(np.int64), np.where(same, lengths, 0)) for ids, lengths in sides]
        (a, n_a), (b, n_b) = sides
        ends_a, ends_b = (np.cumsum(table.lengths[ids]) for table, ids in zip(self._bytes, (a, b), strict=True))
        groups_a, groups_b = shared_groups(ends_a, ends_b)

        per_group = np.bincount(groups_a), np.bincount(groups_b)
        first_word = np.repeat(np.arange(len(words)), n_a)[np.cumsum(per_group[0]) - 1]  # the word of each group
        n_groups = np.bincount(first_word, minlength=len(words))
        n_links = np.bincount(first_word, per_group[0] * per_group[1], len(words)).astype(np.int64)
        text, text_lengths = _write_groups((a, b), (groups_a, groups_b), self._digits)
        self._text.append(text, np.bincount(first_word, text_lengths, len(words)).astype(np.int64))

        group_a, id_a, times_a = _distinct(groups_a, a)
        group_b, id_b, times_b = _distinct(groups_b, b)
        in_group = np.bincount(group_b, minlength=len(per_group[0]))
        partners = in_group[group_a]
        at = np.repeat((np.cumsum(in_group) - in_group)[group_a] - np.cumsum(partners) + partners, partners) + np.arange(partners.sum())
        lengths = np.bincount(first_word[group_a], partners, len(words)).astype(np.int64)
        self._pairs.append(np.repeat(id_a, partners) << PAIR_BITS | id_b[at], lengths)
        self._times.append(np.repeat(times_a, partners) * times_b[at], lengths)
        self._counts = np.append(self._counts, np.stack([n_a, n_b, n_groups, n_links, ~same], axis=1), axis=0)

    def align(self, texts: list[str | None]) -> Alignment:
        """Align each text with a space before it; null, empty and not restorable texts have no tokens."""
        if (kept := self._words.forget()) is not None:
            self._counts = self._counts[kept]
            for runs in (self._text, self._pairs, self._times):
                runs.keep(kept)
        words: list[str] = []
        n_words: list[int] = []
        for text in texts:
            own = split_words(" " + text) if text else []
            words += own
            n_words.append(len(own))
        numbers, new = self._words.number(words)
        if new:
            self._learn(new)
        counts = np.stack([_sums(column, np.array(n_words, np.int64)) for column in self._counts[numbers].T], axis=1)
        lost = counts[:, 4] > 0
        counts[lost] = 0
        owner = np.repeat(np.arange(len(texts)), n_words)
        numbers, owner = numbers[~lost[owner]], owner[~lost[owner]]

        text = self._text.take(numbers).tobytes()
        ends = np.cumsum(np.bincount(owner, self._text.lengths[numbers], len(texts)).astype(np.int64))
        groups = [text[a : max(a, b - 1)] for a, b in zip(np.append(0, ends[:-1]), ends, strict=True)]

        word_keys, uses = np.unique(owner * len(self._words) + numbers, return_counts=True)
        owner, numbers = np.divmod(word_keys, max(1, len(self._words)))
        lengths = self._pairs.lengths[numbers]
        pairs, times = self._pairs.take(numbers), self._times.take(numbers) * np.repeat(uses, lengths)
        owner = np.repeat(owner, lengths)
        order = np.argsort(owner << 2 * PAIR_BITS | pairs, kind="stable")
        owner, pairs, times = owner[order], pairs[order], times[order]
        first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (pairs[1:] != pairs[:-1]))[: len(pairs)])
        times = np.add.reduceat(times, first) if len(first) else times
        return Alignment(counts[:, :4], groups, pairs[first], times, np.bincount(owner[first], minlength=len(texts)))


def _table(values: list[bytes]) -> RaggedIds:
    table = RaggedIds(np.uint8)
    table.append(np.frombuffer(b"".join(values), np.uint8), np.array([len(v) for v in values]))
    return table


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, pieces_model: bytes) -> Aligner:
    """One for all tasks of a Python worker."""
    return Aligner(tokenizer_json, pieces_model)


def align_tokens(docs: DataFrame, tokenizer_json: str, pieces_model: bytes) -> DataFrame:
    """Token groups of every text of ``docs`` (doc_id, text), each text read with a space before it.

    Per row: doc_id, the numbers of tokens, groups and links (pairs of tokens
    in one group), ``groups`` as text (``a1,a2|b1;a3|b2,b3``, decimal ids in
    order), and the different id pairs with their numbers of links. Null and
    empty texts, and texts that one of the tokenizers does not give back byte
    for byte, have no tokens. Repeated rows and rows without a doc_id are
    treated like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(tokenizer_json, pieces_model)
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                found = own.align(part["text"].to_pylist())
                offsets = pa.array(np.append(0, np.cumsum(found.n_pairs)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"], *(pa.array(column) for column in found.counts.T),
                        pa.array(found.groups, pa.binary()).cast(pa.string()),
                        pa.ListArray.from_arrays(offsets, pa.array(found.pairs)), pa.ListArray.from_arrays(offsets, pa.array(found.times)),
                    ],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Every linked id pair: in how many rows it occurs, and whether no other pair of its first id occurs in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = store(counts.withColumn("a", F.shiftright("pair", PAIR_BITS)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))  # as many rows as the vocabulary at most
    return counts.join(F.broadcast(most), "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Add to each row its links of a first id's most frequent pair (n_best) and the sum of all links' counts (count_sum).

    The most frequent pairs are looked up in every task, which covers nearly
    all links; the others are joined by pair.
    """
    counts = store(counts, "scored-pairs")
    top = counts.orderBy(F.desc("documents"), "pair").limit(common_pairs).toArrow().sort_by("pair")
    common = aligned.sparkSession.sparkContext.broadcast(
        tuple(top[c].to_numpy() for c in ("pair", "documents")) + (top["best"].to_numpy(zero_copy_only=False).astype(np.int64),)
    )
    columns = [c for c in aligned.columns if c not in ("pairs", "times")]
    rows = aligned.withColumn("row", F.monotonically_increasing_id())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = common.value
        for batch in batches:
            offsets = batch["pairs"].offsets.to_numpy()
            pairs, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            sums = [_sums(np.where(found, times * values[at], 0) if len(known) else times * 0, np.diff(offsets)) for values in (best, documents)]
            rare = pa.array(np.append(0, np.cumsum(np.bincount(owner[~found], minlength=batch.num_rows))), pa.int32())
            rare = [pa.ListArray.from_arrays(rare, pa.array(values[~found])) for values in (pairs, times)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), batch["row"], *map(pa.array, sums), *rare], [*columns, "row", "n_best", "count_sum", "pairs", "times"]
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(columns).schema)
    scored = store(rows.mapInArrow(look_up, f"{kept}, row long, n_best long, count_sum long, pairs array<long>, times array<long>"), "scored-links")
    rare = scored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    rare = rare.join(counts, rare["pairs"] == counts["pair"]).groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("long")).alias("rare_best"), F.sum(F.col("times") * F.col("documents")).alias("rare_sum")
    )
    total = {c: (F.col(c) + F.coalesce(r, F.lit(0))).alias(c) for c, r in (("n_best", "rare_best"), ("count_sum", "rare_sum"))}
    return scored.join(rare, "row", "left").select(*columns, *total.values())


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its links are in the corpus."""
    aligned = align_tokens(read_table(spark, folder, "documents"), read_tokenizer(), read_pieces_model())
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = store(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), "alignments")
    return score_links(aligned, pair_counts(aligned))
