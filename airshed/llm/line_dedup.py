"""Removal of passages that repeat across documents.

A passage is a run of lines.  Every three consecutive lines form a window, so
windows overlap and a repeated passage of any length is covered by the repeated
windows inside it.  The first occurrence of a window in the corpus (smallest
``doc_id``, then earliest line) stays; the lines of every later occurrence are
marked, overlapping marks are merged, and marked lines are removed.  Where a later
occurrence overlaps the first one of its own window, as in a refrain, the shared
lines stay.

Windows travel as hashes.  Counting them is a partial aggregation, so a passage
that stands in a third of all documents costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.membership import may_contain
from airshed.llm.workspace import Workspace

LINES = 3
#: All white space, so that line ends of other systems, tabs and wide spaces count as such.
WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _stripped(text: Column) -> Column:
    return F.trim(text, F.lit(WHITE))


def _windows(text: Column) -> Column:
    """Hash and first line number of every run of three consecutive lines that hold words."""

    def of(lines: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(lines) - LINES)
        return F.when(
            F.size(lines) >= LINES,
            F.transform(starts, lambda i: F.struct(F.xxhash64(*(F.get(lines, i + k)["h"] for k in range(LINES))).alias("window"), *(F.get(lines, i + k)["at"].alias(f"line{k}") for k in range(LINES)))),
        )

    numbered = F.transform(F.split(text, "\n", -1), lambda x, i: F.struct(F.xxhash64(_stripped(x)).alias("h"), i.alias("at"), (_stripped(x) != "").alias("filled")))
    return F.element_at(F.transform(F.array(F.filter(numbered, lambda x: x["filled"])), of), 1)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut later occurrences of repeated three-line windows out of every text.

    ``docs`` needs ``doc_id`` and ``text``.  Returns every input row with all its
    columns, the shortened ``text`` and two more: ``lines_removed`` and
    ``emptied`` (true if nothing but blank lines is left of a text that lost
    lines).

    Blank lines neither break nor fill a window, and white space around a line is
    ignored.  Texts with fewer than three lines, and null texts, stay as they
    are.  Rows equal in ``doc_id`` and ``text`` count as one document and are cut
    alike; a null ``doc_id`` sorts after all others.  Input columns named like
    the two new ones are replaced.
    """
    work = Workspace(docs.sparkSession, "line-dedup")
    places = [f"line{k}" for k in range(LINES)]
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id"), F.col("_row_key"), *places)
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row_key"), F.struct("*").alias("_row"))
    windows = work.store(rows.select("doc_id", "_row_key", F.inline(_windows(F.col("text")))))
    repeated = work.store(windows.groupBy("window").agg(F.count("*").alias("n"), F.min(order).alias("first")).where("n > 1").select("window", "first"))
    later = windows.join(repeated, "window").where(order > F.col("first"))
    kept = F.when(F.col("first._row_key") == F.col("_row_key"), F.array(*(f"first.{k}" for k in places))).otherwise(F.array().cast("array<int>"))
    marked = work.store(
        later.select("_row_key", F.explode(F.array_except(F.array(*places), kept)).alias("line"))
        .groupBy("_row_key").agg(F.collect_set("line").alias("_cut"))
    )
    lines = F.split("text", "\n", -1)
    cut = F.map_from_arrays("_cut", "_cut")
    left = F.filter(F.transform(lines, lambda x, i: F.when(~F.map_contains_key(cut, i), x)), lambda x: x.isNotNull())
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    listed = may_contain(marked, "_row_key")(F.col("_row_key"))
    joined = rows.where(listed).join(marked, "_row_key", "left")
    whole = rows.where(~listed).withColumn("_cut", F.lit(None).cast("array<int>"))
    found = {
        "text": text,
        "lines_removed": F.when(F.col("_cut").isNull(), 0).otherwise(F.size("_cut")),
        "emptied": F.col("_cut").isNotNull() & (_stripped(text) == ""),
    }
    changed = joined.unionByName(whole).select("_row", F.struct(*(value.alias(name) for name, value in found.items())).alias("_found"))
    columns = {name: "_row" for name in docs.columns} | dict.fromkeys(found, "_found")
    return changed.select(*(F.col(side).getField(name).alias(name) for name, side in columns.items()))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table with repeated passages cut down to their first occurrence."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "text", "lines_removed", "emptied")
