"""The typed price history: immutable day folders and a log of published versions.

Layout: <path>/days/run=<id>/date=<yyyy-MM-dd>/part-*.parquet and <path>/_versions/ (Parquet).
A write puts its rows into a folder of its own run. Only then does it publish a version,
by one file that lists the days it changed. Readers take the day folders that the latest
version (or any earlier one) consists of, so a write that stopped part way changes
nothing, a rewritten day is replaced all at once, and older versions stay readable.
One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetrail.schemas import HISTORY, HISTORY_COLUMNS

DAYS = "days"
VERSION_LOG = "_versions"
# One row per version and day folder it adds. `replaces` drops the day's earlier folders, and
# a cleared day has no run. `source` names what the rows came from, such as a stream's batch.
VERSIONS = T.StructType([
    T.StructField("version", T.IntegerType(), False),
    T.StructField("day", T.DateType(), True),
    T.StructField("replaces", T.BooleanType(), False),
    T.StructField("run", T.StringType(), True),
    T.StructField("rows", T.LongType(), False),
    T.StructField("source", T.StringType(), True),
    T.StructField("published_at", T.TimestampType(), False),
])

# Which folders of each day the warehouse load has taken.
LOAD_LOG = "_loads"
LOADS = T.StructType([T.StructField("day", T.DateType(), True), T.StructField("runs", T.StringType(), True)])


def list_folder(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, whether it is a folder) of everything directly in `path`; nothing if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [(f.getPath().getName(), f.isDirectory()) for f in files.listStatus(folder)] if files.exists(folder) else []


def _log(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    log = f"{path.rstrip('/')}/{name}"
    return spark.read.schema(schema).parquet(log) if list_folder(spark, log) else spark.createDataFrame([], schema)


def version_log(spark: SparkSession, path: str) -> DataFrame:
    """Every version's changes (no rows when the history does not exist yet)."""
    return _log(spark, path, VERSION_LOG, VERSIONS)


def latest_version(spark: SparkSession, path: str) -> int:
    """The number of the latest version, 0 when there is none."""
    return version_log(spark, path).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]


def day_folders(spark: SparkSession, path: str, version: int | None = None) -> dict:
    """{day: [(run, rows), ...]} of a version, by default the latest; a cleared day has no folders.

    The log has a row for each day that a write changed, so it is small enough to collect.
    """
    log = version_log(spark, path)
    entries = (log if version is None else log.where(F.col("version") <= version)).collect()
    days: dict = {}
    for e in sorted(entries, key=lambda e: (e["version"], not e["replaces"])):
        if e["replaces"]:
            days[e["day"]] = []
        if e["run"] is not None:
            days.setdefault(e["day"], []).append((e["run"], e["rows"]))
    return days


def committed_days(spark: SparkSession, path: str) -> list:
    """Days that hold rows."""
    return [day for day, folders in day_folders(spark, path).items() if folders]


def watermark(spark: SparkSession, path: str, default: str = "1900-01-01") -> dt.date:
    """Latest day that holds rows, or `default` when the history is empty."""
    return max((d for d in committed_days(spark, path) if d is not None), default=dt.date.fromisoformat(default))


def _read_folders(spark: SparkSession, path: str, folders: list) -> DataFrame:
    """The rows of (run, day) folders, with their `run`. Only these folders are listed."""
    base = f"{path.rstrip('/')}/{DAYS}"
    name = lambda day: "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
    schema = T.StructType([*HISTORY.fields, T.StructField("run", T.StringType())])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/run={run}/date={name(day)}" for run, day in folders])


def read_history(spark: SparkSession, path: str, days: list | None = None, version: int | None = None) -> DataFrame:
    """The rows of the latest version, or of another one; of all days or only of `days`."""
    state = day_folders(spark, path, version)
    folders = [(run, day) for day, parts in state.items() if days is None or day in days for run, _ in parts]
    return _read_folders(spark, path, folders).select(*HISTORY_COLUMNS)


def summarize_versions(spark: SparkSession, path: str) -> DataFrame:
    """(version, date, rows, deals, sale_total) for every version and day that has rows.

    Versions share most of their day folders, so each day's content is read and counted once,
    however many versions hold it.
    """
    contents: dict = {}
    held = []
    for version in range(1, latest_version(spark, path) + 1):
        for day, parts in day_folders(spark, path, version).items():
            if parts:
                held.append((version, contents.setdefault((day, tuple(run for run, _ in parts)), len(contents))))
    folders = [(run, day, number) for (day, runs), number in contents.items() for run in runs]
    rows = _read_folders(spark, path, sorted({(run, day) for run, day, _ in folders}, key=str))
    of_folder = spark.createDataFrame(folders, "run string, day date, content int")
    matched = rows.join(of_folder, (rows["run"] == of_folder["run"]) & rows["date"].eqNullSafe(of_folder["day"]))
    counted = matched.groupBy("content", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("deal_id").alias("deals"), F.sum("sale_price").alias("sale_total")
    )
    return counted.join(spark.createDataFrame(held, "version int, content int"), "content").select(
        "version", "date", "rows", "deals", "sale_total"
    )


def stage_rows(rows: DataFrame, path: str) -> str:
    """Write rows into the day folders of a new run, which no reader sees yet; returns the run.

    Spark gathers each day and splits a large one, so tasks and files follow the data's size.
    """
    return _stage(rows.select(*HISTORY_COLUMNS).hint("rebalance", "date"), path)


def _stage(gathered: DataFrame, path: str) -> str:
    run = uuid.uuid4().hex
    gathered.write.partitionBy("date").parquet(f"{path.rstrip('/')}/{DAYS}/run={run}")
    return run


def publish(spark: SparkSession, path: str, changes: list, source: str | None = None) -> int:
    """Publish a version of (day, replaces, run, rows) changes by writing one file; returns its number.

    A version without changes gets a row that changes nothing.
    """
    version, now = latest_version(spark, path) + 1, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = [(version, day, replaces, run, int(rows), source, now) for day, replaces, run, rows in changes or [(None, False, None, 0)]]
    spark.createDataFrame(entries, VERSIONS).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/{VERSION_LOG}")
    return version


def _staged_days(spark: SparkSession, path: str, run: str) -> dict:
    """{day: rows} of a run, counted in its finished files."""
    names = [n[len("date="):] for n, folder in list_folder(spark, f"{path.rstrip('/')}/{DAYS}/run={run}") if folder and n.startswith("date=")]
    days = [None if n == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(n) for n in names]
    return {r["date"]: r["count"] for r in _read_folders(spark, path, [(run, d) for d in days]).groupBy("date").count().collect()}


def write_days(rows: DataFrame, path: str, days: list) -> list:
    """Replace `days` with `rows`, all at once; days without rows end empty. Returns [(day, rows)].

    `rows` must hold only rows of `days`.
    """
    return _publish_days(rows.sparkSession, path, stage_rows(rows, path), days)


def _publish_days(spark: SparkSession, path: str, run: str, days: list) -> list:
    counts = _staged_days(spark, path, run)
    publish(spark, path, [(d, True, run if d in counts else None, counts.get(d, 0)) for d in days])
    return [(d, counts.get(d, 0)) for d in days]


# Rows of a day that are compared and written by one task.
TASK_ROWS = 500_000


def write_distinct_days(spark: SparkSession, path: str, days: list) -> list:
    """Write `days` again with each of their rows once, all at once. Returns [(day, rows)].

    Each day is gathered once, in as many parts as its rows need, both to compare and to write it.
    """
    most = max(sum(rows for _, rows in parts) for day, parts in day_folders(spark, path).items() if day in days)
    part = F.pmod(F.xxhash64("deal_id", "store_id", "game_title", "sale_price"), F.lit(most // TASK_ROWS + 1))
    gathered = read_history(spark, path, days).withColumn("part", part).repartition("date", "part").distinct().drop("part")
    return _publish_days(spark, path, _stage(gathered, path), days)


def append_rows(rows: DataFrame, path: str, source: str) -> bool:
    """Add rows to their days, once for each `source`; returns whether they were new.

    A source that stopped before its version was published is written again under a new run.
    """
    spark = rows.sparkSession
    if not version_log(spark, path).where(F.col("source") == source).isEmpty():
        return False
    run = stage_rows(rows, path)
    publish(spark, path, [(d, False, run, n) for d, n in _staged_days(spark, path, run).items()], source)
    return True


def clear_days(spark: SparkSession, path: str, days: list) -> None:
    """Leave `days` without rows; their folders stay for earlier versions."""
    if days:
        publish(spark, path, [(d, True, None, 0) for d in days])


def merge_parts(spark: SparkSession, path: str, most: int = 1) -> dict:
    """Gather each day that consists of more than `most` folders into one; returns {day: folders before}.

    The rows stay the same, so days that the warehouse load has taken stay taken. Earlier
    versions keep their folders. With no such day nothing is written. Raises, publishing
    nothing, if the gathered rows are not as many as the log has for the day.
    """
    split = {day: parts for day, parts in day_folders(spark, path).items() if len(parts) > most}
    if not split:
        return {}
    to_load = days_to_load(spark, path)
    loaded = [day for day in split if day not in to_load]
    run = stage_rows(read_history(spark, path, list(split)), path)
    counts = _staged_days(spark, path, run)
    wrong = [day for day, parts in split.items() if counts.get(day) != sum(rows for _, rows in parts)]
    if wrong:
        raise RuntimeError(f"merging would change the number of rows of {wrong}")
    publish(spark, path, [(day, True, run, counts[day]) for day in split])
    if loaded:
        record_loaded(spark, path, loaded)
    return {day: len(parts) for day, parts in split.items()}


def restore_version(spark: SparkSession, path: str, version: int) -> int:
    """Publish a version with the rows of an earlier one, without copying any; returns its number."""
    if not 1 <= version <= latest_version(spark, path):
        raise ValueError(f"there is no version {version}")
    now, then = day_folders(spark, path), day_folders(spark, path, version)
    changes = []
    for day in [d for d in {*now, *then} if now.get(d, []) != then.get(d, [])]:
        parts = then.get(day) or [(None, 0)]
        changes += [(day, i == 0, run, rows) for i, (run, rows) in enumerate(parts)]
    return publish(spark, path, changes)


def unfinished_runs(spark: SparkSession, path: str) -> list[str]:
    """Runs that wrote rows but stopped before they published them."""
    published = {r["run"] for r in version_log(spark, path).select("run").distinct().collect()}
    runs = [n[len("run="):] for n, folder in list_folder(spark, f"{path.rstrip('/')}/{DAYS}") if folder and n.startswith("run=")]
    return sorted(r for r in runs if r not in published)


def _runs_by_day(spark: SparkSession, path: str) -> dict:
    return {day: ",".join(run for run, _ in parts) for day, parts in day_folders(spark, path).items() if parts}


def days_to_load(spark: SparkSession, path: str) -> list:
    """Days with rows whose present folders `record_loaded` has not noted yet."""
    done = {(r["day"], r["runs"]) for r in _log(spark, path, LOAD_LOG, LOADS).distinct().collect()}
    return [day for day, runs in _runs_by_day(spark, path).items() if (day, runs) not in done]


def record_loaded(spark: SparkSession, path: str, days: list) -> None:
    """Note that the warehouse holds the present rows of `days`, so later loads skip them."""
    rows = [(day, runs) for day, runs in _runs_by_day(spark, path).items() if day in days]
    spark.createDataFrame(rows, LOADS).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/{LOAD_LOG}")


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write header CSV (overwriting the folder) that reads back to the same rows.

    Quotes are doubled, white space is kept, NULL is an unquoted empty field and an
    empty string a quoted one. `single_file` coalesces to one part file.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by export_csv with an explicit schema (multi-line fields allowed).

    A quoted empty field is read as a marker made for this read, which no field can hold,
    so empty strings stay distinct from NULLs.
    """
    empty = uuid.uuid4().hex
    raw = (
        spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
        .option("emptyValue", empty).option("enforceSchema", "false").csv(path)
    )
    return raw.select(*[
        (F.when(F.col(f.name) == empty, F.lit("")).otherwise(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
        for f in schema.fields
    ])


def read_csv_tree(spark: SparkSession, prefix: str, schema: T.StructType, legacy_escapes: bool = False) -> DataFrame:
    """Read every *.csv under `prefix` (recursively) with an explicit schema.

    Header names are checked against the schema (a reordered file raises instead of
    silently swapping values), and `source_file` names each row's file. Files written by
    Spark's default CSV options escape quotes with a backslash; `legacy_escapes` reads
    those.
    """
    reader = (
        spark.read.schema(schema).option("header", "true").option("enforceSchema", "false")
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").option("multiLine", "true")
    )
    if not legacy_escapes:
        reader = reader.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "header"})
    return reader.csv(prefix).withColumn("source_file", F.col("_metadata.file_path"))
