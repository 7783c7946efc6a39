"""The stages of the corpus pipeline, one by one and together."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tidewater.llm.tables import read_table, store

#: Columns named like those that the stages work with.
CLASHING = ["toxicity", "overlap", "text_key", "others", "personal_data", "kept"]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, folder):
    """The documents table with clashing columns and odd rows; all added texts are made up for the test."""
    table = read_table(spark, folder, "documents")
    item = next(r.text for r in read_table(spark, folder, "benchmark").collect() if len(r.text.split()) >= 12)
    story = " ".join(f"word{i}" for i in range(60))
    texts = [(-9, None), (-8, ""), (None, "no id"), (None, None), (-7, story), (-6, story + " more"), (-7, "another text of the same id"),
             (-7, story), (-5, f"they ask: {item} and so on"), (-4, "seen from 10.0.0.1 today")]
    odd = spark.createDataFrame(texts, "doc_id long, text string")
    odd = odd.select(*[c if c in odd.columns else F.lit(None).cast(table.schema[c].dataType).alias(c) for c in table.columns])
    return store(table.unionByName(odd).withColumns({c: F.concat(F.lit(f"{c} of "), F.coalesce("doc_id", F.lit(0))) for c in CLASHING}), "docs")


def odd_rows(result, docs):
    """Texts of the added rows in a stage's result, whose other columns must be as before."""
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(r[c] == f"{c} of {r.doc_id or 0}" for r in rows for c in CLASHING)
    return sorted(((r.doc_id, r.text) for r in rows if r.doc_id is None or r.doc_id < 0), key=str), {r.doc_id for r in rows}


def test_toxicity_stage(spark, data_root, docs):
    folder = f"{data_root}/sf0.1"  # the smaller tables have too few toxic documents to learn from
    added = docs.where("doc_id is null or doc_id < 0").select("doc_id", "text", *CLASHING)
    table = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = table.withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in CLASHING}).unionByName(added)
    odd, kept = odd_rows(pipeline.drop_toxic(spark, docs, folder), docs)
    assert len(odd) == 10
    toxic = {r.doc_id: r.toxic for r in read_table(spark, folder, "labels").collect()}
    gone = toxic.keys() - kept
    assert sum(toxic[i] for i in gone) >= 0.9 * len(gone) and sum(toxic[i] for i in gone) >= 0.8 * sum(toxic.values())


def test_near_duplicate_stage(spark, folder, docs):
    odd, _ = odd_rows(pipeline.drop_near_duplicates(spark, docs, folder), docs)
    assert [i for i, _ in odd if i is not None] == [-4, -5, -7, -7, -8, -9]
    assert len([i for i, _ in odd if i is None]) == 2
    assert len({text for i, text in odd if i == -7}) == 2


def test_decontamination_stage(spark, folder, docs):
    odd, _ = odd_rows(pipeline.drop_contaminated(spark, docs, folder), docs)
    assert len(odd) == 9 and -5 not in {i for i, _ in odd}


def test_masking_stage(spark, folder, docs):
    result = pipeline.mask_personal_data(spark, docs, folder)
    odd, kept = odd_rows(result, docs)
    assert dict(odd)[-4] == "seen from [ip] today" and len(odd) == 10 and len(kept) == docs.select("doc_id").distinct().count()


def test_whole_pipeline(spark, folder):
    pieces = pipeline.run(spark, folder).select("doc_id", "start", "length", "doc_tokens").collect()
    ends = {}
    for doc_id, start, length, total in sorted(pieces):
        assert start == ends.get(doc_id, (0, total))[0]
        ends[doc_id] = start + length, total
    assert ends and all(end == total for end, total in ends.values())
    assert ends.keys() < {r.doc_id for r in read_table(spark, folder, "documents").select("doc_id").collect()}
