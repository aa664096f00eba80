"""Loads into the raw tables: history backfills, appends and daily document merges.

Raw tables are stored partitioned by ``reading_date``.  History loads append
validated lines (rejects go to a quarantine table with their reason);
document loads merge new readings so each reading keeps one current row,
rewriting only the dates they touch.  Loading the same files twice leaves a
table unchanged.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.operators.merge import dates_of_readings, resolve_versions
from airshed.schemas import PM25_MEASURES, PM25_RAW, PSI_MEASURES, PSI_RAW, names
from airshed.sources import history as H
from airshed.sources import landed as L
from airshed.sources.layer_store import replace_dates, stored_or_empty
from airshed.storage import by_date, delete_work_dir, new_work_dir, sorted_by_date

RAW_SCHEMAS = {"psi": PSI_RAW, "pm2.5": PM25_RAW}
MEASURES = {"psi": PSI_MEASURES, "pm2.5": PM25_MEASURES}


def instant(value: dt.datetime | str) -> F.Column:
    """A TIMESTAMP literal for an instant; naive datetimes and text without an offset are UTC.

    The literal is cast from text carrying an explicit offset, so the session
    time zone plays no part.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        text = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00"
    else:
        text = str(value).strip()
        if not (text.endswith("Z") or "+" in text[10:] or text[10:].count("-") > 0):
            text += "+00:00"
    return F.lit(text).cast("timestamp")


def read_raw(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Scan a stored raw table (partitioned by reading_date) with its declared schema."""
    schema = RAW_SCHEMAS[feed]
    return spark.read.schema(schema).parquet(path).select(*names(schema))


def append_raw(batch: DataFrame, path: str, feed: str = "psi", arranged: bool = False) -> None:
    """Append a validated, lineage-stamped batch to a raw table without merging.

    ``arranged`` says that each task of ``batch`` has the rows of few dates: they aren't shuffled again.
    """
    rows = (sorted_by_date if arranged else by_date)(batch.select(*names(RAW_SCHEMAS[feed])), "reading_date")
    rows.write.mode("append").partitionBy("reading_date").parquet(path)


def with_lineage(rows: DataFrame, digests: DataFrame, load_ts: dt.datetime | str) -> DataFrame:
    """Stamp lineage on rows: their file's digest (joined by ``source_file``) and the load time.

    ``digests`` has one row per file; adaptive execution broadcasts it when
    it is small and otherwise joins it by file, splitting a file with many
    rows across tasks.
    """
    return rows.join(digests, "source_file", "left").withColumn("load_ts", instant(load_ts))


def history_batch(staged: DataFrame, feed: str, load_ts: dt.datetime | str, sites: DataFrame | None = None):
    """Standardize staged history lines; return (valid rows in raw layout, rejected lines).

    PSI lines get missing coordinates from the site registry first.  Every
    valid row is stamped with its file, the file's digest and ``load_ts``.
    """
    if feed == "psi":
        lines = H.standardize_psi_history_filled(staged, sites) if sites is not None else H.standardize_psi_history(staged)
        fields = ("timestamp", "region", "latitude", "longitude", *PSI_MEASURES)
    else:
        lines = H.standardize_pm25_history(staged)
        fields = ("timestamp", "region", "latitude", "longitude", *PM25_MEASURES)
    valid = lines.where(F.col("reject_reason").isNull())
    rows = with_lineage(valid, H.file_digests(staged, fields), load_ts).select(
        *[F.lit(None).cast("timestamp_ntz").alias(c) if c == "updated_at" else F.col(c) for c in names(RAW_SCHEMAS[feed])]
    )
    rejects = lines.where(F.col("reject_reason").isNotNull()).select("source_file", "line_number", "reject_reason")
    return rows, rejects


def load_history(
    staged: DataFrame,
    feed: str,
    load_ts: dt.datetime | str,
    raw_path: str,
    quarantine_path: str,
    sites: DataFrame | None = None,
) -> None:
    """Bulk history load: append valid rows to the raw table, quarantine rejected lines."""
    rows, rejects = history_batch(staged, feed, load_ts, sites)
    append_raw(rows, raw_path, feed)
    rejects.write.mode("append").parquet(quarantine_path)


def load_history_folder(
    spark: SparkSession, folder: str, root: str, load_ts: dt.datetime | str, sites: DataFrame
) -> DataFrame:
    """First filling of both raw tables under ``root`` from CSV files; returns a report per file.

    ``folder`` holds the files of each feed in ``psi`` and ``pm2.5``.  Accepted lines
    are appended to the raw tables, all others go to ``<root>/rejects`` with file,
    line number and reason.  The report counts what was stored.
    """
    reports = []
    for feed, table in (("psi", "psi_readings"), ("pm2.5", "pm25_readings")):
        rejects = f"{root}/rejects/{table}"
        load_history(H.read_history(spark, f"{folder}/{feed}", feed), feed, load_ts, f"{root}/{table}", rejects, sites)
        stored = read_raw(spark, f"{root}/{table}", feed).groupBy("source_file", "ts", "region").agg(F.count("*").alias("n"))
        loaded = stored.groupBy("source_file").agg(
            F.sum("n").alias("loaded"), F.count("*").alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        )
        rejected = spark.read.parquet(rejects).groupBy("source_file").agg(F.count("*").alias("rejected"))
        reports.append(loaded.join(rejected, "source_file", "full").select(F.lit(feed).alias("feed"), "*"))
    report = reports[0].unionByName(reports[1]).fillna(0, ["loaded", "rejected", "readings"])
    return report.select(
        "feed", "source_file", (F.col("loaded") + F.col("rejected")).alias("lines"), "loaded", "rejected", "readings", "first_ts", "last_ts"
    )


def document_rows(landed: DataFrame, feed: str, load_ts=None, fields: L.PayloadFields | None = None) -> DataFrame:
    """All rows of landed documents for one feed, in raw layout, stamped with a load time.

    Each document is read by the layout that it is in, or all by ``fields`` if given.
    ``load_ts`` is an instant for the whole batch, or None when ``landed``
    carries a per-file ``load_ts`` column (as a streaming micro-batch does).
    """
    if fields is None:
        parsed = reduce(DataFrame.unionByName, (L.read_feed_json(L.in_layout(landed, layout), feed, fields=layout) for layout in L.LAYOUTS))
    else:
        parsed = L.read_feed_json(landed, feed, fields=fields)
    if load_ts is None:
        rows = parsed.join(landed.select(F.col("path").alias("source_file"), "load_ts"), "source_file")
    else:
        rows = parsed.withColumn("load_ts", instant(load_ts))
    return rows.select(*names(RAW_SCHEMAS[feed]))


def split_rejects(rows: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejects): PSI rows outside ``national`` without both coordinates are ``missing_coordinates``."""
    missing = (F.col("latitude").isNull() | F.col("longitude").isNull()) & (F.col("region") != F.lit("national"))
    if feed != "psi":
        missing = F.lit(False)
    return rows.where(~missing), rows.where(missing).select("source_file", "ts", "region", F.lit("missing_coordinates").alias("reject_reason"))


def document_batch(landed: DataFrame, feed: str, load_ts=None, fields: L.PayloadFields | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejects) of landed documents; see ``document_rows``."""
    return split_rejects(document_rows(landed, feed, load_ts, fields), feed)


def load_documents(
    spark: SparkSession,
    landed: DataFrame,
    feed: str,
    load_ts,
    raw_path: str,
    quarantine_path: str | None = None,
) -> list[dt.date]:
    """Daily load: parse landed documents, quarantine rejects, merge into the raw table.

    Only partitions are rewritten that hold a reading of the documents, stored rows
    of these readings under another ``reading_date`` included; each then has one
    current row per reading.  Rows that lose a merge are kept in
    ``<raw_path>_superseded``: a row equal to a stored or superseded one in every
    column but ``load_ts`` is not new, so loading files again, in any order and
    any number of times, changes nothing, even if files tie on ``updated_at``.
    Losers are stored before the raw table is rewritten, so a load that failed in
    between can be repeated.  Rejected rows go to ``quarantine_path`` and files that
    are no complete document to ``<quarantine_path>_files``, each once, with a reason.
    Returns the dates whose current readings may have changed.
    """
    staging = new_work_dir(spark, "raw-merge")
    document_rows(landed, feed, load_ts).write.parquet(f"{staging}/new")
    rows, rejects = split_rejects(spark.read.schema(RAW_SCHEMAS[feed]).parquet(f"{staging}/new"), feed)
    if quarantine_path:
        documents = L.parsed_documents(landed.where(F.col("feed") == feed))
        unusable = documents.where(~F.col("complete")).select(F.col("path").alias("source_file"), F.lit("unparseable").alias("reject_reason"))
        for rejected, path in ((rejects, quarantine_path), (unusable, f"{quarantine_path}_files")):
            known = stored_or_empty(spark, path, rejected)
            same = [rejected[c].eqNullSafe(known[c]) for c in rejected.columns]
            rejected.join(known, same, "left_anti").write.mode("append").parquet(path)
    stored = read_raw(spark, raw_path, feed)
    dates = dates_of_readings(rows, stored)
    if dates:
        _merge_rows(rows, stored, feed, raw_path, dates, staging)
    delete_work_dir(spark, staging)
    return dates


def _merge_rows(rows: DataFrame, stored: DataFrame, feed: str, raw_path: str, dates: list[dt.date], staging: str) -> None:
    touched = F.col("reading_date").isin(*dates)
    spark, schema, old = rows.sparkSession, RAW_SCHEMAS[feed], stored.where(touched)
    superseded_path = f"{raw_path}_superseded"
    superseded = stored_or_empty(spark, superseded_path, old).where(touched)
    resolve_versions(old, superseded, rows, MEASURES[feed]).write.parquet(f"{staging}/resolved")
    resolved = spark.read.schema(T.StructType([*schema.fields, T.StructField("current", T.BooleanType())])).parquet(f"{staging}/resolved")
    losers = sorted_by_date(resolved.where(~F.col("current")).drop("current"), "reading_date")
    losers.write.mode("append").partitionBy("reading_date").parquet(superseded_path)
    replace_dates(resolved.where("current").drop("current"), raw_path, schema, "reading_date", dates, arranged=True)


def next_load_time(spark: SparkSession, data_dir: str) -> dt.datetime:
    """Default load time: one hour after the latest load recorded in either raw table."""
    from airshed.sources.tables import read_table

    latest = (
        read_table(spark, data_dir, "psi_readings")
        .select("load_ts")
        .unionByName(read_table(spark, data_dir, "pm25_readings").select("load_ts"))
        .agg(F.max(F.unix_micros("load_ts")).alias("us"))
        .first()["us"]
    )
    base = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest or 0)
    return base + dt.timedelta(hours=1)


def _history_job(spark: SparkSession, data_dir: str, feed: str, load_ts, root: str | None) -> DataFrame:
    from airshed.sources.tables import read_table

    root = root or new_work_dir(spark, "history-load")
    load_ts = load_ts or next_load_time(spark, data_dir)
    staged = read_table(spark, data_dir, "psi_staged" if feed == "psi" else "pm25_staged")
    sites = read_table(spark, data_dir, "sites") if feed == "psi" else None
    raw_path = f"{root}/{'psi' if feed == 'psi' else 'pm25'}_readings"
    load_history(staged, feed, load_ts, raw_path, f"{root}/{feed}_history_rejects", sites)
    return read_raw(spark, raw_path, feed)


def psi_history_load(spark: SparkSession, data_dir: str, load_ts=None, root: str | None = None) -> DataFrame:
    """Backfill PSI history into a raw table (fresh under ``root``); returns the appended rows."""
    return _history_job(spark, data_dir, "psi", load_ts, root)


def pm25_history_load(spark: SparkSession, data_dir: str, load_ts=None, root: str | None = None) -> DataFrame:
    """Backfill PM2.5 history into a raw table (fresh under ``root``); returns the appended rows."""
    return _history_job(spark, data_dir, "pm2.5", load_ts, root)
