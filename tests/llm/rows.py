"""Small tables that the corpus tests build; all texts, names and numbers in them are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, first: int = 0) -> DataFrame:
    """One document a text; pairs give their own doc_id."""
    rows = [t if isinstance(t, tuple) else (first + i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(d, t, "en", "made up", len(t or "")) for d, t in rows], DOCUMENTS)


def words(seed: int, n: int) -> list[str]:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def odd_texts() -> list:
    """Null, empty and blank texts, ties, repeated rows, a missing doc_id and a long text."""
    long = " ".join(words(1, 30_000))
    return [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "one"), (4, "one"), (None, "one two"), (5, long), (6, long + " end")]
