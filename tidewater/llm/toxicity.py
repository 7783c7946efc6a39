"""Score texts for abuse by a learned lexicon, misspellings included.

The lexicon holds the words that labelled toxic documents use and others do
not, judged by the different words they follow, so that a copied passage
counts once. A word of a text is looked up by intersecting its Levenshtein
automaton with the lexicon's trie, which finds terms at most one edit away.
Each find is weighed by the words around it: other finds nearby speak for
abuse, quotation marks around it for a report of it. A logistic model turns
the sums into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table, store

#: Labelled documents that the lexicon and the model are learned from, at most.
TRAINING_DOCUMENTS = 12_000
LEXICON_TERMS = 1000
#: Words on either side of a find that make up its context.
CONTEXT_WORDS = 10
#: Shorter terms are only found as they are: too many words are one edit away.
FUZZY_LENGTH = 4
#: A misspelt find counts as this much of a direct one, since it may be another word.
MISSPELT_SHARE = 0.5
REJECT_FROM = 0.7
#: Share of its uses that a term must have in toxic documents, and the evidence for it (a log likelihood ratio)
#: beyond what the luckiest of all words would show by chance.
LEAST_SHARE = 0.8
SURPLUS = 1.0
_KNOWN_WORDS = 200_000

_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NAMES = ["abusive", "quoted", "most"]
_FEATURES = ", ".join(f"{name} double" for name in _NAMES)
_OPENING, _CLOSING = '"“«„', '"”»“'


def words_of(text: str) -> list[str]:
    return text.encode().translate(_WORD_BYTES).decode().split(" ")


class Lexicon:
    """A trie of terms that finds the term at most one edit from a word."""

    def __init__(self, terms: Iterable[str], innocent: Iterable[str] = ()) -> None:
        self._trie: dict = {}
        self._innocent = set(innocent)
        self.terms = set(terms)
        fuzzy = [t for t in self.terms if len(t) >= FUZZY_LENGTH]
        for term in fuzzy:
            node = self._trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        self._heads = {t[: min(3, len(t) // 2)] for t in fuzzy}  # one edit leaves a term's first or last letters alone
        self._tails = {t[-min(3, len(t) // 2) :] for t in fuzzy}

    def find(self, word: str) -> int:
        """2: a term; 1: a misspelt one; 0: neither."""
        if word in self.terms:
            return 2
        if len(word) < FUZZY_LENGTH - 1 or word in self._innocent:
            return 0
        if not any(word[:n] in self._heads or word[-n:] in self._tails for n in (2, 3)):
            return 0
        return int(self._near(self._trie, word, {(0, 0)}))

    def _near(self, node: dict, word: str, states: set[tuple[int, int]]) -> bool:
        """``states``: (letters of ``word`` read, edits) that the automaton can be in at this node."""
        if "" in node and any(len(word) - at + edits <= 1 for at, edits in states):
            return True
        for letter, below in node.items():
            if not letter:
                continue
            after = set()
            for at, edits in states:
                if word[at : at + 1] == letter:
                    after.add((at + 1, edits))
                if not edits:
                    after |= {(at, 1), (at + 1, 1)} if at < len(word) else {(at, 1)}
                    if word[at + 1 : at + 2] == letter:
                        after.add((at + 2, 1))
            if after and self._near(below, word, after):
                return True
        return False


class _Finds(dict):
    """What the lexicon says of each word met so far."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon

    def __missing__(self, word: str) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = found = self._lexicon.find(word)
        return found


class Scanner:
    """Features of a text: abusive and quoted finds, and the densest context."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._finds = _Finds(lexicon)

    def features(self, text: str | None) -> tuple[float, float, float]:
        words = words_of(text or "")
        found = np.fromiter(map(self._finds.__getitem__, words), np.int8, len(words))
        if not found.any():
            return 0.0, 0.0, 0.0
        places = [m.span() for m in _WORD.finditer(text)]
        kinds = [k for k, word in zip(found, words, strict=True) if word]
        hits = [i for i, kind in enumerate(kinds) if kind]
        weights = [(0, MISSPELT_SHARE, 1)[k] for k in kinds]
        abusive = quoted = most = 0
        for i in hits:
            before = text[places[max(0, i - CONTEXT_WORDS)][0] : places[i][0]]
            after = text[places[i][1] : places[min(len(places) - 1, i + CONTEXT_WORDS)][1]]
            if _is_quoted(before, after):
                quoted += 1
            else:
                abusive += weights[i]
                most = max(most, sum(weights[max(0, i - CONTEXT_WORDS) : i + CONTEXT_WORDS + 1]))
        return float(np.log1p(abusive)), float(np.log1p(quoted)), float(np.log1p(most))


def _is_quoted(before: str, after: str) -> bool:
    """Whether a quotation opens before the word and closes after it."""
    opened = max(before.rfind(c) for c in _OPENING)
    closed = max(before.rfind(c) for c in "”»")
    odd = before.count('"') % 2 == 1 or opened > closed and before[opened] != '"'
    return opened >= 0 and odd and any(c in after for c in _CLOSING)


class ToxicityModel:
    def __init__(self, lexicon: Lexicon, weights: np.ndarray) -> None:
        self.lexicon, self.weights = lexicon, weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.weights[1:] + self.weights[0])))


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Lexicon and weights from ``labels`` (doc_id, toxic) and the texts of at most ``TRAINING_DOCUMENTS`` of them."""
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                words = [w for w in words_of(text) if w]
                found = sorted(dict(zip(words, ["", *words], strict=False)).items())  # a word and the one before it
                yield pa.RecordBatch.from_pydict(
                    {"word": [w for w, _ in found], "after": [a for _, a in found], "toxic": [bool(toxic)] * len(found)},
                    pa.schema([("word", pa.string()), ("after", pa.string()), ("toxic", pa.bool_())]),
                )

    uses = texts.mapInArrow(pairs, "word string, after string, toxic boolean")
    uses = uses.groupBy("word", "after").agg(F.max(F.col("toxic").cast("int")).alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    words = store(uses.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "words")
    total = {bool(r.toxic): r["count"] for r in chosen.groupBy("toxic").count().collect()}
    base = total.get(True, 0) / max(sum(total.values()), 1)
    toxic, clean, uses = F.col("toxic"), F.col("clean"), F.col("toxic") + F.col("clean")
    evidence = toxic * F.log(toxic / uses / max(base, 1e-9)) + F.when(clean > 0, clean * F.log(clean / uses / max(1 - base, 1e-9))).otherwise(0)
    likely = words.where((toxic > 0) & (toxic >= LEAST_SHARE * uses) & (evidence >= math.log(max(words.count(), 1)) + SURPLUS))
    terms = likely.orderBy(F.desc("toxic"), "word").limit(LEXICON_TERMS)
    terms = [r.word for r in terms.collect()]
    innocent = [r.word for r in words.where("clean > 0").select("word").mapInArrow(_misspelt(terms), "word string").collect()]
    lexicon = Lexicon(terms, innocent)
    rows = texts.mapInArrow(_features(lexicon, "toxic"), f"toxic int, {_FEATURES}").collect()
    table = np.array([tuple(r) for r in rows], float).reshape(-1, 4)
    return ToxicityModel(lexicon, _fit(table[:, 1:], table[:, 0] > 0))


def _misspelt(terms: list[str]):
    """Of the words in clean documents, those that would pass for a misspelt term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            found = [w for w in batch["word"].to_pylist() if lexicon.find(w) == 1]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["word"])

    return run


def _features(lexicon: Lexicon, key: str):
    """The column ``key`` and the features of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(lexicon)
        for batch in batches:
            found = np.array([scanner.features(t.as_py()) for t in batch["text"]]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch[key], *map(pa.array, found.T.copy())], [key, *_NAMES])

    return run


def _fit(features: np.ndarray, toxic: np.ndarray, shrink: float = 0.02) -> np.ndarray:
    """Weights of a logistic model, the constant first, by Newton's method."""
    table = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(table.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        slope = table.T @ (p - toxic) + shrink * weights
        curve = (table * (p * (1 - p))[:, None]).T @ table + shrink * np.eye(len(weights))
        weights = weights - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1 for every whole text (null: empty); it replaces one of that name."""
    docs = docs.drop("toxicity").withColumn("toxicity", F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(model.lexicon)
        for batch in batches:
            found = np.array([scanner.features(t.as_py()) for t in batch["text"]]).reshape(-1, 3)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["toxicity"] = pa.array(model.scores(found))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, docs.schema)


def is_held_out() -> Column:
    """A third of the documents, chosen by doc_id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels`` of documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, folder, "labels").where(~is_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECT_FROM).cast("int").alias("predicted"),
    )
