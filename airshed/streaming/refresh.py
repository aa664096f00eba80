"""Continuously maintained hourly and daily layers over both raw feeds.

Both raw tables are read as file streams (new files of each table, oldest
first) and unioned into one stream, so either feed may arrive first and one
checkpoint covers both.  Each micro-batch appends its rows to the job's own
copy of the raw tables (the state), then recomputes the layers for every
date its rows can change.  Appending a replayed batch twice only adds exact
copies, which the merge counts once, so restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.plans import layers as LY
from airshed.plans import loads as LD
from airshed.schemas import PM25_RAW, PSI_RAW, names
from airshed.storage import in_ranges

# The trigger interval keeps layers within the 30-minute freshness target.
DEFAULT_TRIGGER = "15 minutes"


def raw_streams(
    spark: SparkSession, psi_dir: str, pm25_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Both raw tables as one stream of PSI-shaped rows tagged with ``feed``."""

    def reader(schema):
        r = spark.readStream.schema(schema).format("parquet")
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r

    psi = reader(PSI_RAW).load(psi_dir).select(
        F.lit("psi").alias("feed"), *names(PSI_RAW), F.lit(None).cast("double").alias("pm25_hourly")
    )
    pm25 = reader(PM25_RAW).load(pm25_dir)
    pm25 = pm25.select(
        F.lit("pm2.5").alias("feed"),
        *[F.col(c) if c in pm25.columns else F.lit(None).cast(PSI_RAW[c].dataType).alias(c) for c in names(PSI_RAW)],
        "pm25_hourly",
    )
    return psi.unionByName(pm25)


def refresh_batch(
    batch: DataFrame, state_root: str, layers_root: str, layers: tuple[str, ...]
) -> None:
    """Append one micro-batch to the state raw tables and refresh the layers of its dates.

    Each step reads the batch from its files again: cached rows would take the memory that the steps sort in.
    """
    spark = batch.sparkSession
    new_psi = batch.where(F.col("feed") == "psi").select(*names(PSI_RAW))
    new_pm25 = batch.where(F.col("feed") == "pm2.5").select(*names(PM25_RAW))
    psi_path, pm25_path = f"{state_root}/psi_readings", f"{state_root}/pm25_readings"
    for new, path, feed in ((new_psi, psi_path, "psi"), (new_pm25, pm25_path, "pm2.5")):
        LD.append_raw(in_ranges(new, "reading_date", "region", "ts"), path, feed, arranged=True)
    psi_all, pm25_all = LD.read_raw(spark, psi_path, "psi"), LD.read_raw(spark, pm25_path, "pm2.5")
    dates = LY.affected_dates(psi_all, pm25_all, new_psi, new_pm25)
    LY.refresh_layers(psi_all, pm25_all, layers_root, dates, layers)


def start_layer_refresh(
    spark: SparkSession,
    psi_dir: str,
    pm25_dir: str,
    state_root: str,
    layers_root: str,
    checkpoint_dir: str,
    layers: tuple[str, ...] = ("hourly", "daily"),
    available_now: bool = False,
    processing_time: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that keeps ``layers`` current under ``layers_root``.

    State raw tables are created empty under ``state_root`` when missing.
    """
    for feed, schema in (("psi", PSI_RAW), ("pm25", PM25_RAW)):
        path = f"{state_root}/{feed}_readings"
        try:
            spark.read.schema(schema).parquet(path).limit(0).collect()
        except Exception:
            spark.createDataFrame([], schema).write.mode("append").partitionBy("reading_date").parquet(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(batch, state_root, layers_root, layers)

    writer = (
        raw_streams(spark, psi_dir, pm25_dir, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
