"""Identify a text's language by compression.

Each language has a zstandard dictionary of raw text in that language. A text
compresses best with the dictionary whose words it shares, so the smallest
result names the language. If the runner-up is nearly as small, the choice is
marked as uncertain.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table

#: Labelled documents that a language's dictionary is filled from, and its size in bytes.
SAMPLE_DOCUMENTS = 3000
DICTIONARY_BYTES = 60_000
#: Texts are compressed in pieces, so that a long one leans on the dictionary to its end.
PIECE_BYTES = 4000
#: The runner-up must be this much larger, relative to the smallest result.
LEAST_MARGIN = 0.02

#: Short matches count, since what languages share least is their syllables; sizes are without headers.
_SETTINGS = zstandard.ZstdCompressionParameters(
    window_log=18, chain_log=17, hash_log=17, search_log=4, min_match=4, target_length=32,
    strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False,
)

_LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def _letters(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw text for each value of ``lang``, from a bounded sample of ``labelled`` (doc_id, text, lang).

    A language with little text has a short dictionary, one without letters none.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_DOCUMENTS)
    share = DICTIONARY_BYTES // 15  # so that no document fills a dictionary
    texts = labelled.select("doc_id", F.substring("text", 1, share).alias("text")).where("text is not null")
    texts = texts.join(F.broadcast(chosen), "doc_id")
    before = F.sum(F.length("text")).over(Window.partitionBy("lang").orderBy("place")) - F.length("text")
    found: dict[str, list[bytes]] = defaultdict(list)
    # Twice the size, since only letters are kept.
    for row in texts.withColumn("before", before).where(F.col("before") < 2 * DICTIONARY_BYTES).orderBy("lang", "place").collect():
        found[row.lang].append(_letters(row.text))
    dictionaries = {lang: b" ".join(filter(None, texts))[:DICTIONARY_BYTES] for lang, texts in found.items()}
    return {lang: raw for lang, raw in dictionaries.items() if raw}


class LanguageClassifier:
    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self._compressors = {}
        for lang, raw in sorted(dictionaries.items(), key=lambda d: (-len(d[1]), d[0])):  # the best known language wins a tie
            data = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=_SETTINGS)
            self._compressors[lang] = zstandard.ZstdCompressor(dict_data=data, compression_params=_SETTINGS)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the margin is wide enough; ``und`` without letters."""
        letters = _letters(text or "")
        if not any(c.isalpha() for c in letters.decode()) or not self._compressors:
            return "und", 0.0, False
        pieces = [letters[i : i + PIECE_BYTES] for i in range(0, len(letters), PIECE_BYTES)]
        sizes = {lang: sum(len(c.compress(p)) for p in pieces) for lang, c in self._compressors.items()}
        best = min(sizes, key=sizes.__getitem__)
        odds = sum(math.exp(max(-50.0, (sizes[best] - size) / (1 + 0.01 * sizes[best]))) for size in sizes.values())
        margin = min((size for lang, size in sizes.items() if lang != best), default=math.inf) / sizes[best] - 1
        return best, 1 / odds, margin >= LEAST_MARGIN


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """doc_id, lang_pred, score and certain for every whole text; nothing but the text counts.

    ``und`` with score 0 if the text is null or has no letters. ``certain`` is
    false where the two best languages are too close to tell.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = LanguageClassifier(dictionaries)
        for batch in batches:
            found = [classifier.classify(text.as_py()) for text in batch["text"]]
            lang, score, certain = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(certain, pa.bool_())],
                ["doc_id", "lang_pred", "score", "certain"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, certain boolean")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them, chosen by doc_id, is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = identify_languages(docs, learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")
