"""Turn a table of documents into packed training sequences.

``run`` applies the stages in order. Each works on all documents that the one
before it kept, and its result is written to the session's shared folder
before the next begins, so a failure costs one stage at most.

Documents have doc_id and text; other columns are carried along unread,
whatever their names. Null and empty texts pass every stage and take one token
in the end. Rows with the same doc_id are one document: they stay or go
together, and only rows that repeat its text too are dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import contamination, near_duplicates, packing, personal_data, toxicity
from tidewater.llm.tables import read_table, store
from tidewater.llm.tokens import read_tokenizer

#: Share of five-word shingles, in percent, from which two documents count as one.
SAME_FROM = 80


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` leaves of doc_id and text, with all other columns as they were."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(0)).alias("others"))
    return judge(rows).select(*[c if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity, learned from ``labels``, is below the limit."""
    model = toxicity.learn(docs, read_table(spark, folder, "labels").where(~toxicity.is_held_out()))
    return _judged(docs, lambda rows: toxicity.score_toxicity(rows, model).where(F.col("toxicity") < toxicity.REJECT_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies, and every document without a doc_id."""
    kept = near_duplicates.near_duplicates(docs, SAME_FROM).where("kept").select("doc_id").distinct()

    def keep(rows: DataFrame) -> DataFrame:
        named = rows.where("doc_id is not null").withColumn("text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "text_key"])
        return named.drop("text_key").join(kept, "doc_id", "left_semi").unionByName(rows.where("doc_id is null"))

    return _judged(docs, keep)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten-word window with ``benchmark``."""
    items = read_table(spark, folder, "benchmark")
    return _judged(docs, lambda rows: contamination.mark_passages(rows, items).where("overlap.n_hit = 0"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    masked = personal_data.mask_personal_data(docs, personal_data.learn_personal_data(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence of 1024 token ids."""
    return packing.pack(docs, read_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder`` and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
