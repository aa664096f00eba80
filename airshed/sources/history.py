"""Staged history lines: validate, type, fill coordinates, stamp lineage.

History files are CSV with every field read as text.  Each line is kept and
given a ``reject_reason`` (or null) instead of being dropped, so rejects can
be quarantined and counted.  Rules, applied after trimming white space:

* time: ``yyyy-MM-dd HH:mm:ss`` local, or ISO with a ``+hh:mm``/``-hh:mm``
  offset converted to UTC+8 wall clock; anything else fails;
* region: lower-cased; blank fails;
* measures and coordinates: blank is null, a finite decimal numeral is its
  double (negatives kept), anything else fails;
* the first failure in the order ``bad_timestamp``, ``blank_region``,
  ``bad_measure``, ``bad_coordinate`` (then, for PSI, ``missing_coordinates``
  when a coordinate is null outside ``national``) is the reason; a failed
  field is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.parsing import is_blank, numeral, reading_time, trimmed
from airshed.schemas import PM25_MEASURES, PSI_MEASURES

NATIONAL = "national"


def _first_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    chain = None
    for reason, failed in checks:
        chain = F.when(failed, F.lit(reason)) if chain is None else chain.when(failed, F.lit(reason))
    return chain


def _standardize(
    staged: DataFrame,
    measures: Sequence[str],
    require_coordinates: bool,
    coordinates: tuple[str, str] | None = None,
) -> DataFrame:
    fields = ("timestamp", "region", "latitude", "longitude", *measures)
    carried = [F.col(c) for c in coordinates] if coordinates else []
    # First projection: trimmed text and typed values as named columns, so the
    # checks below reference columns instead of repeating whole expressions.
    trimmed_df = staged.select(
        "source_file", "line_number", *[trimmed(c).alias(f"_t_{c}") for c in fields], *carried
    )
    typed = trimmed_df.select(
        "*",
        reading_time(F.col("_t_timestamp")).alias("_ts"),
        F.lower(F.col("_t_region")).alias("_region"),
        *[numeral(F.col(f"_t_{c}")).alias(f"_v_{c}") for c in ("latitude", "longitude", *measures)],
    )
    t = {c: F.col(f"_t_{c}") for c in fields}
    v = {c: F.col(f"_v_{c}") for c in ("latitude", "longitude", *measures)}
    ts = F.col("_ts")
    region = F.col("_region")
    lat = v["latitude"] if coordinates is None else F.col(coordinates[0])
    lon = v["longitude"] if coordinates is None else F.col(coordinates[1])
    measure_bad = None
    for m in measures:
        bad = ~is_blank(t[m]) & v[m].isNull()
        measure_bad = bad if measure_bad is None else measure_bad | bad
    lat_bad = ~is_blank(t["latitude"]) & v["latitude"].isNull()
    lon_bad = ~is_blank(t["longitude"]) & v["longitude"].isNull()
    checks = [
        ("bad_timestamp", ts.isNull()),
        ("blank_region", F.coalesce(region, F.lit("")) == ""),
        ("bad_measure", measure_bad),
        ("bad_coordinate", lat_bad | lon_bad),
    ]
    if require_coordinates:
        checks.append(("missing_coordinates", (lat.isNull() | lon.isNull()) & (region != F.lit(NATIONAL))))
    return typed.select(
        "source_file",
        "line_number",
        F.to_date(ts).alias("reading_date"),
        ts.alias("ts"),
        F.when(region != "", region).alias("region"),
        F.when(~lat_bad, lat).alias("latitude"),
        F.when(~lon_bad, lon).alias("longitude"),
        *[v[m].alias(m) for m in measures],
        _first_reason(checks).alias("reject_reason"),
    )


def standardize_psi_history(staged: DataFrame) -> DataFrame:
    """Every staged PSI line typed, with its reject reason or null."""
    return _standardize(staged, PSI_MEASURES, require_coordinates=True)


def standardize_pm25_history(staged: DataFrame) -> DataFrame:
    """Every staged PM2.5 line typed, with its reject reason or null (coordinates optional)."""
    return _standardize(staged, PM25_MEASURES, require_coordinates=False)


def history_coordinate_fill(staged: DataFrame, sites: DataFrame) -> DataFrame:
    """Coordinates for every staged line: from the file when both parse, else from the registry.

    ``coordinate_source`` is ``file``, ``registry`` or null.  The registry is
    joined on the normalized region; adaptive execution broadcasts it when
    it is small and splits skewed regions otherwise.
    """
    return _with_coordinates(staged, sites).select(
        "source_file",
        "line_number",
        F.col("_site").alias("region"),
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
        "coordinate_source",
    )


def _with_coordinates(staged: DataFrame, sites: DataFrame) -> DataFrame:
    """Staged lines with their normalized region ``_site``, coordinates ``_lat`` and ``_lon``, and where these come from."""
    registry = sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("region").alias("_site"), F.col("latitude").alias("_site_lat"), F.col("longitude").alias("_site_lon")
    )
    lines = staged.withColumns(
        {
            "_site": F.lower(trimmed("region")),
            "_file_lat": numeral(trimmed("latitude")),
            "_file_lon": numeral(trimmed("longitude")),
        }
    )
    from_file = F.col("_file_lat").isNotNull() & F.col("_file_lon").isNotNull()
    from_site = F.col("_site_lat").isNotNull()
    return lines.join(registry, "_site", "left").withColumns(
        {
            "_lat": F.when(from_file, F.col("_file_lat")).when(from_site, F.col("_site_lat")),
            "_lon": F.when(from_file, F.col("_file_lon")).when(from_site, F.col("_site_lon")),
            "coordinate_source": F.when(from_file, F.lit("file")).when(from_site, F.lit("registry")),
        }
    )


def standardize_psi_history_filled(staged: DataFrame, sites: DataFrame) -> DataFrame:
    """PSI lines standardized after missing coordinates were supplied from the registry.

    ``missing_coordinates`` is judged after filling; a coordinate that is
    present but not a numeral still rejects the line as ``bad_coordinate``.
    """
    return _standardize(_with_coordinates(staged, sites), PSI_MEASURES, True, ("_lat", "_lon"))


def file_digests(staged: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One digest per staged source file, equal for all of its lines.

    The file's lines are folded with an order-independent sum of 64-bit
    hashes (as decimals, so the sum cannot overflow), which runs as a
    partial aggregate; no file is ever gathered into one task.
    """
    line_hash = F.xxhash64(F.col("line_number"), *[F.col(c) for c in fields]).cast("decimal(20,0)")
    per_file = staged.groupBy("source_file").agg(
        F.sum(line_hash).alias("_h"), F.count(F.lit(1)).alias("_n")
    )
    return per_file.select(
        "source_file",
        F.md5(F.concat_ws("|", F.col("source_file"), F.col("_h").cast("string"), F.col("_n").cast("string"))).alias(
            "source_md5"
        ),
    )


def reject_summary(psi_lines: DataFrame, pm25_lines: DataFrame) -> DataFrame:
    """Rejected history lines per feed and reason: lines, distinct files, share of the feed's lines."""
    both = psi_lines.select(F.lit("psi").alias("feed"), "source_file", "reject_reason").unionByName(
        pm25_lines.select(F.lit("pm2.5").alias("feed"), "source_file", "reject_reason")
    )
    totals = both.groupBy("feed").agg(F.count(F.lit(1)).alias("_all"))
    rejects = (
        both.where(F.col("reject_reason").isNotNull())
        .groupBy("feed", "reject_reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file").alias("files"))
    )
    return rejects.join(totals, "feed").select(
        "feed",
        "reject_reason",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("files").cast("bigint").alias("files"),
        (F.col("lines") / F.col("_all")).alias("share"),
    )


# Field order of the history CSV files after the header line.
HISTORY_FIELDS = {
    "psi": ("timestamp", "region", "latitude", "longitude", "psi", "pm10", "pm25", "o3", "co", "so2", "no2"),
    "pm2.5": ("timestamp", "region", "latitude", "longitude", "pm25_hourly"),
}


def read_history(spark, path: str, feed: str) -> DataFrame:
    """History CSV files under ``path`` as staged lines, every field kept as text.

    The header is line 1 and is skipped, as are blank lines.  Each line is parsed
    with ``from_csv``, so quoted fields and commas inside them are handled and
    nothing is typed or trimmed yet.  ``source_file`` is the file's path relative
    to ``path``.  Large files are read in blocks by several tasks: a line's number
    is its place in its block plus the lines of the blocks before it.
    """
    from airshed.sources.landed import relative_paths

    fields = HISTORY_FIELDS[feed]
    root = path.rstrip("/")
    read = spark.read.option("recursiveFileLookup", True).text(root).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_full"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
    )
    earlier = Window.partitionBy("_full").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = read.groupBy("_full", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    blocks = blocks.select("_full", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    numbered = read.join(blocks, ["_full", "block"]).withColumn("pos", F.col("id") + F.col("shift"))
    lines = relative_paths(numbered, root).withColumnRenamed("path", "source_file").where("pos > 0 and line <> ''")
    schema = ", ".join(f"`{c}` string" for c in fields)
    parsed = lines.select(
        "source_file",
        (F.col("pos") + 1).cast("int").alias("line_number"),
        F.from_csv("line", schema, {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}).alias(
            "f"
        ),
    )
    return parsed.select("source_file", "line_number", *[F.col(f"f.{c}").alias(c) for c in fields])
