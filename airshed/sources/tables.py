"""Read the source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.schemas import SOURCE_TABLES


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: ``<name>.parquet`` if present, else ``<name>``."""
    single = f"{data_dir.rstrip('/')}/{name}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(single)
    there = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return single if there else f"{data_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema (never inferred)."""
    schema = SOURCE_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(spark, data_dir, name))
