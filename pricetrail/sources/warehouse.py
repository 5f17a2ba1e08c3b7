"""The warehouse table: read its loaded keys and append new rows.

A target is a Parquet folder, a day store (whose days can be replaced all at once) or a
JDBC table (url + table name + properties).
Only a missing target counts as empty; any other failure to read it raises.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators.history import conform_to_warehouse
from pricetrail.schemas import HISTORY, WAREHOUSE, WAREHOUSE_KEY
from pricetrail.sources import history_store


@dataclass
class Target:
    """Where the warehouse lives: `path` for Parquet, `day_store` for a folder laid out like the
    history, or `url` and `table` for JDBC."""

    path: str | None = None
    day_store: str | None = None
    url: str | None = None
    table: str | None = None
    properties: dict = field(default_factory=dict)
    batch_size: int = 1000

    def read(self, spark: SparkSession) -> DataFrame:
        if self.path:
            return spark.read.schema(WAREHOUSE).parquet(self.path)
        if self.day_store:
            return conform_to_warehouse(history_store.read_history(spark, self.day_store))
        return spark.read.jdbc(self.url, self.table, properties=self.properties)

    def exists(self, spark: SparkSession) -> bool:
        """Asks the file system or the database's catalog; an error to answer is raised."""
        if self.path:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
            return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
        if self.day_store:
            return history_store.latest_version(spark, self.day_store) > 0
        schema, _, name = self.table.rpartition(".")
        known = spark.read.jdbc(self.url, "information_schema.tables", properties=self.properties).where(F.col("table_name") == name)
        return bool((known.where(F.col("table_schema") == schema) if schema else known).limit(1).count())

    def append(self, rows: DataFrame) -> None:
        if self.path:
            rows.write.mode("append").parquet(self.path)
        elif self.day_store:
            history_store.append_rows(_as_stored(rows), self.day_store, f"load-{uuid.uuid4().hex}")
        else:
            rows.write.mode("append").option("batchsize", self.batch_size).jdbc(self.url, self.table, properties=self.properties)

    def replace_days(self, rows: DataFrame, days: list) -> None:
        """Put `rows`, which all belong to `days`, in the place of those days' rows, all at once."""
        if not self.day_store:
            raise ValueError("days can be replaced in a day store only")
        history_store.write_days(_as_stored(rows), self.day_store, days)


def _as_stored(rows: DataFrame) -> DataFrame:
    """Warehouse rows with the column types of the history, which hold them exactly."""
    return rows.select(*(F.col(f.name).cast(f.dataType) for f in HISTORY.fields))


def read_loaded_keys(spark: SparkSession, target: Target, keys=WAREHOUSE_KEY) -> DataFrame:
    """The key columns of every warehouse row; an empty frame only when the target is missing."""
    if not target.exists(spark):
        return spark.createDataFrame([], WAREHOUSE).select(*keys)
    return target.read(spark).select(*keys)


def loaded_keys_for(spark: SparkSession, target: Target, incoming: DataFrame, keys=WAREHOUSE_KEY,
                    day_column: str = "date") -> DataFrame:
    """Loaded keys restricted to the incoming rows' day range.

    Only keys on those days can match, so the range (two scalars) is pushed into the
    warehouse scan as a filter: partitions or row groups outside it are skipped, and a
    daily load reads a few days of keys instead of the whole table.
    """
    lo, hi = incoming.agg(F.min(day_column), F.max(day_column)).first()
    loaded = read_loaded_keys(spark, target, keys)
    if lo is None:
        return loaded.limit(0)
    return loaded.where(F.col(day_column).between(F.lit(lo), F.lit(hi)))
