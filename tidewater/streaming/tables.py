"""Result tables written one micro-batch at a time.

Without a table format that supports ``MERGE``, a keyed table is kept as a
folder of versions: micro-batch ``N`` writes the rows it changed into
``batch_id=N/attempt=<stamp>``. A batch delivered again after a failure is
written as a new attempt beside the first, and readers take the latest
completed attempt of every batch, so a replayed batch changes nothing and
nothing is ever deleted. Reading a keyed table takes, per key, the row of the
highest ``batch_id``. An existing table's rows can be loaded as the base
version ``-1``.

Stored values are absolute (lifetime counts, not increments), which is what
makes a replayed batch harmless.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.workspace import glob_names, list_names

BASE_VERSION = -1


def _schema(schema: str | StructType, spark: SparkSession) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def _attempt() -> str:
    """A name that sorts by the time of the attempt."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def _completed(spark: SparkSession, path: str, first: str, after: int | None = None,
               upto: int | None = None) -> dict[int, str]:
    """``{number: latest attempt}`` over folders ``<first>=<number>/attempt=*`` holding ``_SUCCESS``.

    Only the folders of numbers in ``(after, upto]`` are looked into.
    """
    chosen = f"{first}=*"
    if after is not None or upto is not None:
        numbers = [int(n.split("=", 1)[1]) for n in list_names(spark, path) if n.startswith(f"{first}=")]
        numbers = [n for n in numbers if (after is None or n > after) and (upto is None or n <= upto)]
        if not numbers:
            return {}
        chosen = first + "={" + ",".join(map(str, numbers)) + "}"
    latest: dict[int, str] = {}
    for parts in glob_names(spark, f"{path}/{chosen}/attempt=*/_SUCCESS", 3):
        number = int(parts[0].split("=", 1)[1])
        attempt = parts[1].split("=", 1)[1]
        if attempt > latest.get(number, ""):
            latest[number] = attempt
    return latest


@dataclass
class BatchTable:
    """Rows written per micro-batch, each batch in its own ``batch_id`` folder."""

    spark: SparkSession
    path: str
    schema: str | StructType

    def write_batch(self, df: DataFrame, batch_id: int) -> str:
        """Write one batch's rows as a new attempt, and name it; readers use the latest completed one."""
        attempt = _attempt()
        df.write.parquet(f"{self.path}/batch_id={batch_id}/attempt={attempt}")
        return attempt

    def with_batch_id(self) -> StructType:
        return StructType(list(_schema(self.schema, self.spark).fields) + [StructField("batch_id", LongType())])

    def batches(self, after: int | None = None, upto: int | None = None) -> dict[int, str]:
        """Completed batches in ``(after, upto]`` and the attempt that counts for each."""
        return _completed(self.spark, self.path, "batch_id", after, upto)

    def read(self, after: int | None = None, upto: int | None = None,
             schema: str | StructType | None = None) -> DataFrame:
        """Rows of the counted attempt of every batch in ``(after, upto]``, with their ``batch_id``."""
        base = _schema(schema or self.schema, self.spark)
        full = StructType(list(base.fields) + [StructField("batch_id", LongType()), StructField("attempt", StringType())])
        chosen = self.batches(after, upto)
        if not chosen:
            return self.spark.createDataFrame([], full).drop("attempt")
        paths = [f"{self.path}/batch_id={b}/attempt={a}" for b, a in sorted(chosen.items())]
        return self.spark.read.schema(full).option("basePath", self.path).parquet(*paths).drop("attempt")

    def rows(self) -> DataFrame:
        """All rows, without the batch id."""
        names = [f.name for f in _schema(self.schema, self.spark).fields]
        return self.read().select(*names)


@dataclass
class KeyedTable(BatchTable):
    """A table with a primary key, kept current by per-batch upserts."""

    keys: tuple[str, ...] = ("word",)
    versions: str | None = None  # the catalog's table of all versions, once ensured

    def ensure(self, namespace: str | None = None, name: str | None = None) -> None:
        """Create the namespace and table if absent; an existing table is left as it is.

        Once ensured, the current rows can be queried by name: ``name`` is a view
        of the latest row of every key over the table ``<name>_versions``, to
        which each batch is added as a partition when it is complete. Ensuring
        twice is the same as once.
        """
        if namespace:
            ns_path = self.path.rsplit("/", 1)[0]
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{ns_path}'")
        if namespace and name:
            self.versions = f"`{namespace}`.`{name}_versions`"
            fields = list(self.with_batch_id().fields) + [StructField("attempt", StringType())]
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.versions} ({cols}) USING parquet "
                f"PARTITIONED BY (batch_id, attempt) LOCATION '{self.path}'"
            )
            base = self.latest_snapshot()
            if base is not None:
                self._add_version(*base, folder=self._snapshot_path(*base))
            for batch_id, attempt in self.batches(after=base and base[0]).items():
                self._add_version(batch_id, attempt)
            keys = ", ".join(f"`{k}`" for k in self.keys)
            names = [f.name for f in _schema(self.schema, self.spark).fields]
            values = ", ".join(f"`{n}`" for n in names if n not in self.keys)
            columns = ", ".join(f"`{n}`" if n in self.keys else f"latest.`{n}`" for n in names)
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS `{namespace}`.`{name}` AS SELECT {columns} FROM ("
                f"SELECT {keys}, max_by(struct({values}), struct(batch_id, attempt)) AS latest "
                f"FROM {self.versions} GROUP BY {keys})"
            )

    def _add_version(self, batch_id: int, attempt: str, folder: str | None = None) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.versions} ADD IF NOT EXISTS PARTITION (batch_id={batch_id}, attempt='{attempt}') "
            f"LOCATION '{folder or f'{self.path}/batch_id={batch_id}/attempt={attempt}'}'"
        )

    def _snapshot_path(self, upto: int, attempt: str) -> str:
        return f"{self.path}/_snapshots/upto={upto}/attempt={attempt}"

    def write_batch(self, df: DataFrame, batch_id: int) -> str:
        attempt = super().write_batch(df, batch_id)
        if self.versions:
            self._add_version(batch_id, attempt)
        return attempt

    def load_base(self, existing: DataFrame) -> None:
        """Load the rows of an existing keyed table as the base version."""
        self.write_batch(existing, BASE_VERSION)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Replace the rows of the keys in ``df``; other keys keep their rows."""
        self.write_batch(df, batch_id)

    def stored(self, schema: str | StructType | None = None, upto: int | None = None) -> DataFrame:
        """Every version that readers still look at, with its ``batch_id``.

        These are the latest complete snapshot (see ``compact``) and the
        batches written after it; older batches are neither listed nor read.
        Right after a compaction this is one row per key.
        """
        columns = _schema(schema or self.schema, self.spark)
        snapshot = self.latest_snapshot(upto)
        versions = self.read(after=snapshot and snapshot[0], upto=upto, schema=schema)
        if snapshot is None:
            return versions
        base = self.spark.read.schema(columns).parquet(self._snapshot_path(*snapshot))
        return base.withColumn("batch_id", F.lit(snapshot[0]).cast("bigint")).unionByName(versions)

    def current(self, schema: str | StructType | None = None, upto: int | None = None) -> DataFrame:
        """The latest row of every key (as of batch ``upto``, when given).

        One aggregation over the stored versions. Spark reduces each task's
        versions of a key before the shuffle.
        """
        names = [f.name for f in _schema(schema or self.schema, self.spark).fields]
        values = [n for n in names if n not in self.keys]
        latest = self.stored(schema, upto).groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
        )
        return latest.select(*self.keys, *[F.col(f"_row.{v}").alias(v) for v in values]).select(*names)

    def latest_snapshot(self, upto: int | None = None) -> tuple[int, str] | None:
        """``(last batch covered, attempt)`` of the newest complete snapshot (of batches up to ``upto``), if any."""
        done = _completed(self.spark, f"{self.path}/_snapshots", "upto", upto=upto)
        return max(done.items(), default=None)

    def compact(self) -> int | None:
        """Write the current rows as one base version that replaces every batch written so far.

        Later reads, also those by name, start from it and skip the batches it
        covers, so reading costs one pass over the keys plus the newer
        batches. It only counts once complete; the files of older versions are
        left in place for a retention job to remove.
        """
        latest = self.latest_snapshot()
        newer = self.batches(after=latest and latest[0])
        if not newer:
            return latest and latest[0]
        upto, attempt = max(newer), _attempt()
        self.current(upto=upto).write.parquet(self._snapshot_path(upto, attempt))
        if self.versions:
            replaced = [dict(part.split("=", 1) for part in row[0].split("/"))
                        for row in self.spark.sql(f"SHOW PARTITIONS {self.versions}").collect()]
            self._add_version(upto, attempt, folder=self._snapshot_path(upto, attempt))
            for old in replaced:
                if int(old["batch_id"]) <= upto:
                    self.spark.sql(f"ALTER TABLE {self.versions} DROP IF EXISTS PARTITION "
                                   f"(batch_id={old['batch_id']}, attempt='{old['attempt']}')")
        return upto
