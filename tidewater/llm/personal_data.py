"""Find personal data: e-mail addresses, IP addresses, card and phone numbers.

Patterns find the regular forms. A character-level tagger, trained on what the
patterns find in a sample and on variants of it, adds forms that they miss,
such as phone numbers without a country code. It reads overlapping windows
around every character that such data cannot do without (a digit or an @).
Where windows disagree, the longest span stands, since a window's edge can only
cut one short.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table
from tidewater.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
#: Documents with a digit or an @ that the tagger is trained on, at most.
TRAINING_DOCUMENTS = 2000
TRAINING_STEPS = 250
WINDOW, STRIDE = 64, 32

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match that fails at the start of a run of its characters fails everywhere in it, so only starts are tried.
_EMAIL_AT_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_COUNTRY_CODE = re.compile(r"\+[0-9]{1,3} ")
_TRIGGER = re.compile("[0-9@]")

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    return 16 <= len(_digits(text)) <= 19 and passes_luhn(_digits(text))


def _is_phone(text: str) -> bool:
    return 8 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[re.Match[str]]:
    """All addresses; one may begin right where the one before ends."""
    at = 0
    while found := _EMAIL.match(text, at) or _EMAIL_AT_START.search(text, at):
        yield found
        at = found.end()


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind, then by start; leftmost matches that do not overlap others of their kind."""
    if not _TRIGGER.search(text):
        return []
    checks = (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone))
    others = [(kind, m.start(), m.end()) for kind, pattern, check in checks for m in pattern.finditer(text) if check(m[0])]
    return [("email", m.start(), m.end()) for m in _emails(text)] + others


class _Taken:
    """Which characters of a text belong to a span already."""

    def __init__(self, text: str, spans: list[Span] = ()) -> None:
        self._marks = bytearray(len(text))
        for span in spans:
            self.add(span)

    def add(self, span: Span) -> None:
        self._marks[span[1] : span[2]] = b"\1" * (span[2] - span[1])

    def overlaps(self, start: int, end: int) -> bool:
        return self._marks.find(1, start, end) >= 0


def _classes(text: str) -> np.ndarray:
    """Class numbers: digits and letters by type, ASCII signs one by one, all else together."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return _CLASS[np.minimum(codes, 128)]


_CLASS = np.array(
    [1 if chr(c).isdigit() else 2 if chr(c).islower() else 3 if chr(c).isupper() else 4 if chr(c).isspace() else 5 if c < 33 else c - 27 for c in range(128)] + [2],
    np.uint8,
)
_N_CLASSES = 128


def windows_of(text: str) -> list[int]:
    """Starts of the overlapping windows that hold every digit and @ with its surroundings."""
    cells, at = set(), 0
    while found := _TRIGGER.search(text, at):
        cell = found.start() // STRIDE
        cells |= {max(cell - 1, 0), cell}
        at = (cell + 1) * STRIDE
    return [c * STRIDE for c in sorted(cells)]


def _cut(classes: np.ndarray, start: int) -> np.ndarray:
    part = classes[start : start + WINDOW]
    return np.pad(part, (0, WINDOW - len(part)))


def train_tagger(texts: list[str], seed: int = 3, steps: int = TRAINING_STEPS) -> Tagger:
    """Learn the patterns' spans, with some phone numbers in national form so that these are found too."""
    rng = np.random.default_rng(seed)
    tagger = Tagger.new(_N_CLASSES, len(KINDS) + 1, 24, rng)
    chars, tags = [], []
    for text in texts:
        own, kept = np.zeros(len(text), np.int64), np.ones(len(text), bool)
        for kind, start, end in pattern_spans(text):
            own[start:end] = KINDS.index(kind) + 1
            if kind == "phone" and (code := _COUNTRY_CODE.match(text, start, end)) and rng.random() < 0.4:
                kept[start : code.end()] = False
        text, own = "".join(c for c, ok in zip(text, kept, strict=True) if ok), own[kept]
        classes = _classes(text)
        for start in windows_of(text):
            chars.append(_cut(classes, start))
            tags.append(_cut(own, start))
    if chars:
        tagger.learn(np.stack(chars), np.stack(tags), steps, 64, rng)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's spans in each text, all windows read together and the longest of overlapping spans kept."""
    starts = [windows_of(text) for text in texts]
    total = sum(map(len, starts))
    if not total:
        return [[] for _ in texts]
    chars = np.zeros((total, WINDOW), np.uint8)
    at = 0
    for text, own in zip(texts, starts, strict=True):
        classes = _classes(text) if own else None
        for start in own:
            chars[at] = _cut(classes, start)
            at += 1
    tags = np.concatenate([tagger.decode(chars[i : i + 2000]) for i in range(0, total, 2000)])
    out, at = [], 0
    for text, own in zip(texts, starts, strict=True):
        found = set()
        for start in own:
            edges = np.flatnonzero(np.diff(tags[at], prepend=0, append=0))  # the last is where a span ends
            found |= {(KINDS[tags[at][a] - 1], start + int(a), min(start + int(b), len(text))) for a, b in pairwise(edges) if tags[at][a]}
            at += 1
        chosen: list[Span] = []
        taken = _Taken(text if found else "")
        for span in sorted(found, key=lambda s: (s[1] - s[2], s[1], s[0])):
            if not taken.overlaps(span[1], span[2]):
                chosen.append(span)
                taken.add(span)
        out.append(sorted(chosen, key=lambda s: s[1]))
    return out


def _plausible(kind: str, text: str) -> bool:
    """What the tagger finds must still hold what its kind is made of."""
    if kind == "email":
        return "@" in text and len(text) >= 6
    return {"ip": 4 <= len(_digits(text)) <= 12 and _is_ip(text) if re.fullmatch("[0-9]+([.][0-9]+){3}", text) else False,
            "card": _is_card(text), "phone": _is_phone(text) and len(_digits(text)) >= 10}[kind]


def all_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the patterns' spans and all spans; what the tagger adds overlaps none of the former."""
    out = []
    for text, tagged in zip(texts, tagged_spans(texts, tagger), strict=True):
        base, added = pattern_spans(text), []
        taken = _Taken(text, base) if tagged else None
        for kind, start, end in tagged:
            inner = text[start:end].strip(" ")
            start = text.index(inner, start)
            end = start + len(inner)
            if _plausible(kind, inner) and not taken.overlaps(start, end):
                added.append((kind, start, end))
        out.append((base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def learn_personal_data(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Tagger:
    """A tagger trained on the digits and @ in at most ``limit`` different texts, those with the lowest hash."""
    around = F.expr(r"regexp_extract_all(text, '(?s).{0,48}[0-9@].{0,80}', 0)")
    found = docs.where(F.col("text").rlike("[0-9@]")).withColumn("place", F.xxhash64("text"))
    chosen = found.select("place").distinct().orderBy("place").limit(limit)
    found = found.join(F.broadcast(chosen), "place").select("place", F.slice(around, 1, 20).alias("parts"))
    rows = found.groupBy("place").agg(F.first("parts").alias("parts")).orderBy("place").collect()
    return train_tagger([part for row in rows for part in row.parts])


_SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with a column ``personal_data``: spans of every whole text (null: none), by kind and start.

    ``base`` marks what the patterns found. A column of that name in ``docs``
    is replaced.
    """
    docs = docs.drop("personal_data").withColumn("personal_data", F.lit(None).cast(_SPANS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            texts = [t or "" for t in batch["text"].to_pylist()]
            for at in range(0, len(texts), 500):
                for base, spans in all_spans(texts[at : at + 500], tagger):
                    known = set(base)
                    found.append([{"kind": s[0], "start": s[1], "end": s[2], "base": s in known} for s in spans])
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["personal_data"] = pa.array(found, _ARROW_SPANS)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, docs.schema)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; null stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = all_spans([t or "" for t in texts], tagger)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["text"] = pa.array([mask(t, s) if s else t for t, (_, s) in zip(texts, found, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the patterns' spans, and all spans as text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_personal_data(docs))
    base = F.filter("personal_data", lambda s: s.base)
    kinds = F.transform(base, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))

    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
