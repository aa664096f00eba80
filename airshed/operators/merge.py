"""Resolve raw reading tables to one current row per reading.

Raw tables are append-only: the same ``(ts, region)`` can arrive many times,
as exact replays of a batch or as corrections.  The merge keeps one row per
key by a total order over the columns, so the result is independent of row
order and partitioning, and merging a merged table changes nothing.

Implementation: a single ``groupBy(ts, region)`` taking the greatest (or
least) struct of the ordering columns.  The aggregate runs partially on the
map side before the shuffle, so a key that arrives millions of times (a
replayed batch, a busy site) is reduced to one row per map task before it
moves; no window has to hold a whole key in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from airshed.schemas import PSI_MEASURES
from airshed.storage import checkpoint_root, in_ranges

KEY = ("ts", "region")
#: Time ranges that a scan for other versions of some readings is limited to, at most.
RANGES = 32


def upsert_order(measures: Sequence[str] = PSI_MEASURES) -> list[str]:
    """Columns deciding the kept row of an upsert, most significant first (greatest wins)."""
    return ["updated_at", "load_ts", "source_file", *measures, "latitude", "longitude", "source_md5"]


def insert_only_order(measures: Sequence[str] = PSI_MEASURES) -> list[str]:
    """Columns deciding the kept row of an insert-only merge (least wins)."""
    return ["load_ts", "source_file", "updated_at", *measures, "latitude", "longitude", "source_md5"]


def ranking_struct(df: DataFrame, order: Sequence[str], alias: str | None = None):
    """Struct of ``order`` followed by every other non-key column, for max/min picking.

    Spark orders structs field by field with nulls lowest, which is exactly
    the tie-break rule of the merge.
    """
    rest = [c for c in df.columns if c not in order and c not in KEY]
    s = F.struct(*[F.col(c) for c in (*order, *rest)])
    return s.alias(alias) if alias else s


def merge_readings(raw: DataFrame, measures: Sequence[str] = PSI_MEASURES, mode: str = "upsert") -> DataFrame:
    """One current row per ``(ts, region)``.

    ``mode="upsert"``: greatest ``updated_at`` wins (null lowest), then
    ``load_ts``, ``source_file``, the measures, coordinates and digest.
    ``mode="insert_only"``: the first-loaded row wins (least ``load_ts``, then
    ``source_file``, ``updated_at``, measures...), so later arrivals for a
    known reading are ignored.  All columns of the kept row are returned
    unchanged, in the input's column order.
    """
    if mode == "upsert":
        picked = F.max(ranking_struct(raw, upsert_order(measures)))
    elif mode == "insert_only":
        picked = F.min(ranking_struct(raw, insert_only_order(measures)))
    else:
        raise ValueError(f"unknown merge mode {mode!r}")
    merged = raw.groupBy(*KEY).agg(picked.alias("_kept"))
    return merged.select(*[F.col(c) if c in KEY else F.col(f"_kept.{c}").alias(c) for c in raw.columns])


def near_keys(keys: DataFrame) -> Column | None:
    """Condition on ``ts`` that holds for every key, for Spark to push into a scan; None without keys.

    Keys are summed up per day.  Days apart from each other get their own range, so
    an old and a new reading do not cause a scan of everything between them.
    """
    days = keys.groupBy(F.to_date("ts").alias("day")).agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).collect()
    return within(days) if days else None


def within(spans: Iterable[Row]) -> Column:
    """Condition on ``ts`` that holds in every span from ``lo`` to ``hi``, each of them within one day."""
    by_day: dict[dt.date, tuple] = {}
    for s in spans:
        lo, hi = by_day.get(s.lo.date(), (s.lo, s.hi))
        by_day[s.lo.date()] = min(lo, s.lo), max(hi, s.hi)
    days = [by_day[day] for day in sorted(by_day)]
    apart = [i for i in range(1, len(days)) if days[i][0] - days[i - 1][1] > dt.timedelta(days=1)]
    widest = sorted(apart, key=lambda i: days[i - 1][1] - days[i][0])[: RANGES - 1]
    starts = [0, *sorted(widest)]
    return reduce(or_, [F.col("ts").between(_ntz(days[a][0]), _ntz(days[b - 1][1])) for a, b in zip(starts, [*starts[1:], len(days)], strict=True)])


def resolve_versions(stored: DataFrame, superseded: DataFrame, arrived: DataFrame, measures: Sequence[str] = PSI_MEASURES) -> DataFrame:
    """The ``stored`` and ``arrived`` rows after an upsert, with ``current``: true for the row that each reading keeps.

    An arrived row that equals a stored or ``superseded`` one in all but ``load_ts`` is not new and left out.  So are
    rows that lost and are equal, in the same sense, to the kept row or a superseded one.  Rows are shuffled once, by
    ranges of time, so the result can be stored by date as it is.
    """
    sources = enumerate((stored, superseded, arrived))
    rows = in_ranges(reduce(DataFrame.unionByName, (df.withColumn("_source", F.lit(i)) for i, df in sources)), *KEY)
    others = [c for c in stored.columns if c not in (*KEY, "load_ts")]
    same = Window.partitionBy(*KEY, *others)
    rows = rows.withColumns({"_first": F.min("_source").over(same), "_lost": F.max(F.col("_source") == 1).over(same)})
    rows = rows.where((F.col("_source") == 0) | (F.col("_first") == 2))
    order = upsert_order(measures)
    order += [c for c in stored.columns if c not in order and c not in KEY]
    best_first = Window.partitionBy(*KEY).orderBy(*[F.desc_nulls_last(c) for c in order])
    version = F.struct(*others)
    ranked = rows.withColumns({
        "current": F.row_number().over(best_first) == 1,
        "_kept": F.first(version).over(best_first.rowsBetween(Window.unboundedPreceding, 0)),
    })
    return ranked.where(F.col("current") | ~(F.col("_lost") | version.eqNullSafe(F.col("_kept")))).select(*stored.columns, "current")


def day_spans(rows: DataFrame) -> list[Row]:
    """First and last ``ts`` (``lo``, ``hi``) of the rows of each ``reading_date`` and ``day`` of ``ts``."""
    days = rows.where(F.col("ts").isNotNull()).groupBy("reading_date", F.to_date("ts").alias("day"))
    return days.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).collect()


def dates_of_readings(rows: DataFrame, stored: DataFrame) -> list[dt.date]:
    """Dates of ``rows`` and of every row of ``stored`` for the same readings.

    Rows filed under the day of their ``ts`` share that date with all such rows of their reading.
    So only rows filed under another date are looked up by key, which saves a shuffle of both tables.
    """
    spans = day_spans(rows)
    if not spans:
        return []
    dates = {s.reading_date for s in spans}
    elsewhere = ~F.col("reading_date").eqNullSafe(F.to_date("ts"))
    moved = stored.where(within(spans) & elsewhere)
    for found, others, here in (
        (day_spans(moved), moved, F.lit(True)),
        ([s for s in spans if s.reading_date != s.day], stored, elsewhere),
    ):
        if found:
            keys = rows.where(within(found) & here).select(*KEY).distinct()
            same = others.where(within(found)).join(keys, list(KEY), "left_semi")
            dates.update(r[0] for r in same.select("reading_date").distinct().collect())
    return sorted(dates - {None})


def _ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no time zone is applied."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def rows_for_dates(raw: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """All raw rows of every reading that has a row on one of ``dates``, its rows on other dates included."""
    on_dates = raw.where(F.col("reading_date").isin(*dates))
    keys = on_dates.select(*KEY).distinct()
    near = near_keys(keys)
    return on_dates if near is None else raw.where(near).join(keys, list(KEY), "left_semi")


def merge_into(
    target: DataFrame, updates: DataFrame, measures: Sequence[str] = PSI_MEASURES, mode: str = "upsert"
) -> DataFrame:
    """Merge ``updates`` into ``target``: the current rows of their union."""
    return merge_readings(target.unionByName(updates), measures, mode)


def _row_struct(cols: Sequence[str]):
    return F.struct(*[F.col(c) for c in cols])


def correction_log(raw: DataFrame, measures: Sequence[str] = PSI_MEASURES) -> DataFrame:
    """Readings that arrived in two or more distinct versions.

    Per ``(ts, region)``: ``versions`` (distinct rows), first and last
    ``load_ts``, the ``updated_at`` and ``source_file`` of the row the upsert
    keeps, and ``stale_last``: whether the latest-loaded row lost to an
    earlier one (a revision that came with an older ``updated_at``).  One
    aggregation pass; no per-key window.
    """
    cols = raw.columns
    up = upsert_order(measures)
    last_order = ["load_ts", "source_file"] + [c for c in up if c not in ("load_ts", "source_file")]
    agg = raw.groupBy(*KEY).agg(
        F.count_distinct(_row_struct(cols)).alias("versions"),
        F.min("load_ts").alias("first_load_ts"),
        F.max("load_ts").alias("last_load_ts"),
        F.max(ranking_struct(raw, up)).alias("_kept"),
        F.max(ranking_struct(raw, last_order)).alias("_last"),
    )
    other = [c for c in cols if c not in KEY]
    same = None
    for c in other:
        eq = F.col(f"_kept.{c}").eqNullSafe(F.col(f"_last.{c}"))
        same = eq if same is None else same & eq
    return agg.where(F.col("versions") >= 2).select(
        "ts",
        "region",
        F.col("versions").cast("bigint").alias("versions"),
        "first_load_ts",
        "last_load_ts",
        F.col("_kept.updated_at").alias("kept_updated_at"),
        F.col("_kept.source_file").alias("kept_source_file"),
        (~same).alias("stale_last"),
    )


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows loaded two or more times verbatim, with their number of ``copies``."""
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_arrivals(raw: DataFrame, lag_hours: float = 24.0, utc_offset_hours: int = 8) -> DataFrame:
    """Per reading date: all rows, rows loaded more than ``lag_hours`` after the local day ended,
    and the greatest delay in hours.

    The day end is local midnight (UTC+8) after ``reading_date`` as an
    instant; computed from epoch values, so the session time zone plays no
    part.  Late rows are data to merge, never to drop.
    """
    day_end_us = (F.unix_date("reading_date").cast("bigint") + 1) * 86_400_000_000 - utc_offset_hours * 3_600_000_000
    delay_us = F.unix_micros("load_ts") - day_end_us
    lag_us = int(round(lag_hours * 3_600_000_000))
    return raw.groupBy("reading_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay_us > F.lit(lag_us), 1)).alias("late_rows"),
        F.max(delay_us / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def ordered_batch_replay(raw: DataFrame, measures: Sequence[str] = PSI_MEASURES) -> DataFrame:
    """Replay load batches ``(source_file, load_ts)`` in load order and report each one's effect.

    Per batch: its position ``step``, row count, ``keys_changed`` (keys whose
    kept upsert row after the batch differs from before, new keys included)
    and ``keys_total`` (distinct keys in the merged state after it).

    Computed without a sequential loop.  Raw rows are shuffled once, by key.
    Each key's rows are reduced to the best row per batch, and a batch changes
    the key when its best row beats the best of all earlier batches.  Steps
    and key totals come from distributed running totals over one row per batch.
    """
    batch_order = ["load_ts", "source_file"]
    per_key = raw.repartition(*KEY).groupBy(*KEY, *batch_order).agg(
        F.max(ranking_struct(raw, upsert_order(measures))).alias("best"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy(*KEY).orderBy(*batch_order).rowsBetween(Window.unboundedPreceding, -1)
    effects = per_key.select(*batch_order, "n", "best", F.max("best").over(earlier).alias("prev")).groupBy(*batch_order).agg(
        F.sum("n").alias("rows"),
        F.count(F.when(F.col("prev").isNull() | (F.col("best") > F.col("prev")), 1)).alias("keys_changed"),
        F.count(F.when(F.col("prev").isNull(), 1)).alias("new_keys"),
    )
    numbered = running_totals(effects, batch_order, "new_keys")
    return numbered.select(
        F.col("_position").alias("step"),
        "source_file",
        "load_ts",
        "rows",
        "keys_changed",
        F.col("_running").alias("keys_total"),
    )


def range_index(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``_range``: the index of its load-order range, bounds sampled by range partitioning.

    Checkpointed to the shared checkpoint folder, so every later use sees
    the same assignment even if a stage has to be recomputed.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    return df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()


def running_totals(
    df: DataFrame, order: Sequence[str], value: str, partitions: int | None = None, ranged: bool = False
) -> DataFrame:
    """Add ``_position`` (1-based rank by ``order``) and ``_running`` (running sum of ``value``).

    A global window would pull every row into one task.  Instead rows are
    split into ranges of ``order`` (``range_index``; pass ``ranged=True``
    when ``df`` already carries ``_range`` from it), numbered and summed
    within each range, and shifted by the totals of all earlier ranges.
    Those totals have one row per range, which bounds what is broadcast.
    ``order`` must identify rows uniquely for positions to be deterministic.
    """
    ranged_df = df if ranged else range_index(df, order, partitions)
    within = Window.partitionBy("_range").orderBy(*order)
    local = ranged_df.select(
        "*",
        F.row_number().over(within).alias("_local_position"),
        F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("_local_running"),
    )
    per_range = ranged_df.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before"),
    )
    keep = [c for c in df.columns if c != "_range"]
    return local.join(F.broadcast(offsets), "_range").select(
        *keep,
        (F.col("_local_position") + F.col("_n_before")).cast("bigint").alias("_position"),
        (F.col("_local_running") + F.col("_s_before")).cast("bigint").alias("_running"),
    )
