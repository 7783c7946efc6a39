"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.workspace import run_folder


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps start from the files: a lost executor costs them nothing that
    was computed before, and nothing is computed twice.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Largest filter of ids, in bits (32 MB).
ID_FILTER_BITS = 1 << 28
_SEGMENT_BITS = 1 << 16


def with_ids(rows: DataFrame, ids: DataFrame, bits: int = ID_FILTER_BITS) -> DataFrame:
    """Rows whose doc_id is in ``ids`` (doc_id long), and few others, picked before any shuffle.

    A join with ``ids`` should follow. The filter holds one hashed bit for
    each id, so its size is bounded; the fuller it is, the more other rows pass.
    """

    def merge(table: pa.Table) -> pa.Table:
        marks = np.zeros(_SEGMENT_BITS, np.uint8)
        marks[table["place"].to_numpy()] = 1
        return pa.table({"segment": table["segment"][:1], "marks": [np.packbits(marks, bitorder="little").tobytes()]})

    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    places = ids.select(F.floor(place / _SEGMENT_BITS).cast("int").alias("segment"), F.pmod(place, F.lit(_SEGMENT_BITS)).cast("int").alias("place"))
    merged = places.distinct().groupBy("segment").applyInArrow(merge, "segment int, marks binary")
    filled = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        at = row.segment * _SEGMENT_BITS // 8
        filled[at : at + len(row.marks)] = np.frombuffer(row.marks, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(filled)

    @F.arrow_udf("boolean")
    def marked(places: pa.Array) -> pa.Array:
        places = places.to_numpy(zero_copy_only=False)
        return pa.array(shared.value[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1)

    return rows.where("doc_id is not null").where(marked(place))
