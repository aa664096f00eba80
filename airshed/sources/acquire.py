"""Download the daily feeds: manifest, fetch, land, audit.

* ``request_manifest`` / ``previous_day_manifest``: one request per day and
  feed; "yesterday" is measured in local time (``Asia/Singapore``).
* ``fetch_feeds``: one GET per manifest row, run on the executors with
  ``mapInPandas``, repeated after a wait if it fails.  The partition count
  bounds how many requests run at once;
  every request has a timeout and every failure is recorded as a row while
  the other rows continue.  A task may be retried, so callers store the
  fetched rows once (``daily_feed_download`` writes them as a fetch log)
  before landing them.
* ``land_payloads``: each good payload becomes one JSON file, named after its
  feed and day, in the folder of its feed and day.
* ``audit_landing_folder``: expected feed-days against what the folder holds,
  from the names and sizes of the requested days' files.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.paths import landing_path
from airshed.operators.downloads import audit_landing, request_manifest
from airshed.schemas import LANDED_FILES, names
from airshed.sources.landed import read_landing_folder, relative_paths

FETCHED_SCHEMA = (
    "feed string, request_date date, http_status int, payload string, error string, "
    "payload_bytes bigint, attempted_at timestamp, ok boolean"
)

# Public endpoints of the two feeds; each takes the day as ``date=YYYY-MM-DD``.
FEED_URLS = {
    "psi": "https://api-open.data.gov.sg/v2/real-time/api/psi",
    "pm2.5": "https://api-open.data.gov.sg/v2/real-time/api/pm25",
}

Fetcher = Callable[[str, dt.date], tuple[int | None, str | None, str | None]]


class HttpFetcher:
    """GET ``<url of feed>?date=YYYY-MM-DD`` accepting JSON; returns (status, body, error)."""

    def __init__(self, urls: dict[str, str] | None = None, timeout: float = 30.0):
        self.urls = dict(urls or FEED_URLS)
        self.timeout = timeout

    def __call__(self, feed: str, day: dt.date) -> tuple[int | None, str | None, str | None]:
        url = self.urls[feed] + "?" + urllib.parse.urlencode({"date": day.isoformat()})
        request = urllib.request.Request(url, headers={"accept": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8"), None
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp else None
            return e.code, body, f"HTTP {e.code}: {e.reason}"
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"


def previous_day_manifest(
    spark: SparkSession, as_of: dt.datetime, tz: str = "Asia/Singapore", feeds=("psi", "pm2.5")
) -> DataFrame:
    """Requests for the day before ``as_of`` in local time ``tz``.

    ``as_of`` (naive values are UTC) is turned into UTC wall-clock time and
    converted to ``tz`` with ``convert_timezone`` on TIMESTAMP_NTZ values,
    so the session time zone plays no part.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    text = as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.lit(text).cast("timestamp_ntz"))
    day = spark.range(1).select(F.date_sub(F.to_date(local), 1).alias("d")).first()["d"]
    return request_manifest(spark, day, day, feeds)


def _ask(fetcher: Fetcher, feed: str, day: dt.date, more: dict) -> tuple:
    """One request: (status, payload, error, payload bytes, time, ok).  Only a JSON payload is a good answer."""
    attempted = pd.Timestamp.now(tz="UTC")
    try:
        status, body, error = fetcher(feed, day, **more)
    except Exception as e:
        status, body, error = None, None, f"{type(e).__name__}: {e}"
    ok = status == 200 and error is None
    if ok:
        try:
            json.loads(body)
        except (TypeError, ValueError) as e:
            ok, error = False, f"{type(e).__name__}: {e}"
    return status, body, error, len(body.encode("utf-8")) if body is not None else None, attempted, ok


def _fetch_partition(fetcher: Fetcher, keys: list[str], max_attempts: int, wait: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    answer = ["http_status", "payload", "error", "payload_bytes", "attempted_at", "ok"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Failed requests wait together, so a long list of them costs one wait per round and not one each.
            out, left = [], batch.to_dict("records")
            for attempt in range(max_attempts):
                if attempt and left:
                    time.sleep(wait * 2 ** (attempt - 1))
                tries = [(row, _ask(fetcher, row["feed"], row["request_date"], {k: v for k, v in row.items() if k not in ("feed", "request_date")})) for row in left]
                out += [(*(row[k] for k in keys), *got) for row, got in tries]
                left = [row for row, got in tries if not got[-1]]
            yield pd.DataFrame(out, columns=[*keys, *answer]).astype({"http_status": "Int32", "payload_bytes": "Int64"})

    return run


def fetch_feeds(
    manifest: DataFrame, fetcher: Fetcher | None = None, parallelism: int = 4, max_attempts: int = 1, wait: float = 30.0
) -> DataFrame:
    """Request every manifest row until its first good answer, at most ``max_attempts`` times.

    Returns one row per try with its status, payload or error.  Before a second try ``wait`` seconds pass,
    and twice as long before each later one; other requests go on meanwhile.  ``parallelism`` partitions bound
    the number of concurrent requests.  Manifest columns beside ``feed`` and ``request_date`` are given to
    ``fetcher`` by name; a ``batch`` column is returned as well.
    """
    keys = [c for c in ("batch", "feed", "request_date") if c in manifest.columns]
    schema = ("batch string, " if "batch" in keys else "") + FETCHED_SCHEMA
    return manifest.repartition(parallelism).mapInPandas(_fetch_partition(fetcher or HttpFetcher(), keys, max_attempts, wait), schema)


def download_with_retries(
    manifest: DataFrame, landing_dir: str, log_dir: str, fetcher: Fetcher | None = None, max_attempts: int = 3, wait: float = 30.0
) -> DataFrame:
    """Request a manifest of ``batch``, ``feed`` and ``request_date``, repeating what fails; returns a row per request.

    Every try is logged under ``log_dir`` (a new folder), and good answers are landed from the log.  The
    result has the number of ``attempts``, the ``outcome`` (``landed`` or ``failed``) and the last try's ``http_status`` and ``error``.
    """
    fetched = fetch_feeds(manifest, fetcher, max_attempts=max_attempts, wait=wait)
    fetched.write.parquet(log_dir)
    log = manifest.sparkSession.read.schema(fetched.schema).parquet(log_dir)
    land_payloads(log, landing_dir)
    last = F.max_by(F.struct("ok", "http_status", "error"), F.struct("ok", "attempted_at")).alias("last")
    requests = log.groupBy("batch", "feed", "request_date").agg(F.count("*").cast("int").alias("attempts"), last)
    return requests.select("batch", "feed", "request_date", "attempts", F.when(F.col("last.ok"), "landed").otherwise("failed").alias("outcome"), "last.http_status", "last.error")


def write_files(files: DataFrame, root: str) -> None:
    """Write every row's ``content`` to ``<root>/<path>``, byte for byte, from the executors.

    A file appears under its name only when it is complete, so a task that is
    run again replaces its files and a reader never sees half of one.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = FileSystem.from_uri(root)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                folder, _, name = f"{base}/{path}".rpartition("/")
                store.create_dir(folder, recursive=True)
                part = f"{folder}/.{name}.{uuid.uuid4().hex}"
                with store.open_output_stream(part) as out:
                    out.write(content.encode("utf-8"))
                store.move(part, f"{folder}/{name}")
            yield batch[["path"]]

    files.select("path", "content").mapInPandas(write, "path string").write.format("noop").mode("overwrite").save()


def land_payloads(fetched: DataFrame, landing_dir: str) -> None:
    """Write each good payload as one JSON file in its feed and day folder of ``landing_dir``.

    Files are named by ``landing_path``, followed by the start of the payload's
    digest: other answers for a day get files of their own, the same answer does
    not.  A ``path`` column, if there is one, names the files instead.
    """
    good = fetched.where("ok")
    path = F.col("path") if "path" in fetched.columns else landing_path("feed", "request_date", F.substring(F.md5("payload"), 1, 8))
    write_files(good.select(path.alias("path"), F.col("payload").alias("content")), landing_dir)


def _with_feed_and_day(files: DataFrame) -> DataFrame:
    """Add ``feed`` and ``day`` from the folders of ``path`` (``PSI/2025_01_03`` or ``feed=PSI/day=2025_01_03``)."""
    parts = F.split("path", "/")
    day = F.to_date(F.regexp_replace(parts[1], "^day=", ""), "yyyy_MM_dd")
    return files.withColumns({"feed": F.lower(F.regexp_replace(parts[0], "^feed=", "")), "day": day})


def _day_folders(spark: SparkSession, landing_dir: str, manifest: DataFrame | None) -> list[str]:
    """Day folders of ``landing_dir``, of the requested days if a manifest is given."""
    days = "*" if manifest is None else "{" + ",".join(f"*{r[0]:%Y_%m_%d}" for r in manifest.select("request_date").distinct().collect()) + "}"
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{landing_dir.rstrip('/')}/*/{days}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().toString() for status in found or []]


def landed_folder_files(spark: SparkSession, landing_dir: str, manifest: DataFrame | None = None) -> DataFrame:
    """Files of a landing folder, or of a manifest's days in it, as landed-file rows."""
    folders = _day_folders(spark, landing_dir, manifest)
    if not folders:
        return spark.createDataFrame([], LANDED_FILES)
    return _with_feed_and_day(read_landing_folder(spark, landing_dir, folders=folders)).select(*names(LANDED_FILES))


def audit_landing_folder(manifest: DataFrame, spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per requested feed-day: files and bytes found in the landing folder, ``landed`` or ``missing``."""
    folders = _day_folders(spark, landing_dir, manifest)
    if not folders:
        return audit_landing(manifest, spark.createDataFrame([], LANDED_FILES))
    sizes = spark.read.format("binaryFile").load(folders).select(F.col("path").alias("_full"), "length")
    return audit_landing(manifest, _with_feed_and_day(relative_paths(sizes, landing_dir)))


def daily_feed_download(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    as_of: dt.datetime | None = None,
    fetcher: Fetcher | None = None,
    manifest: DataFrame | None = None,
    max_attempts: int = 1,
    wait: float = 30.0,
) -> DataFrame:
    """The scheduled job: request yesterday's feeds, log every outcome, land good payloads, audit.

    Failed requests are repeated as by ``fetch_feeds``.

    The fetched rows are written to ``log_dir`` first and landed from that
    stored copy, so a retried task can never land a payload twice.  Returns
    the audit of the requested feed-days.
    """
    if manifest is None:
        manifest = previous_day_manifest(spark, as_of or dt.datetime.now(dt.timezone.utc))
    fetch_feeds(manifest, fetcher, max_attempts=max_attempts, wait=wait).write.mode("append").partitionBy("request_date").parquet(log_dir)
    days = [r[0] for r in manifest.select("request_date").distinct().collect()]
    logged = spark.read.schema(FETCHED_SCHEMA).parquet(log_dir).where(F.col("request_date").isin(days))
    this_run = logged.join(manifest.select("feed", "request_date").distinct(), ["feed", "request_date"], "left_semi")
    latest = this_run.groupBy("feed", "request_date").agg(F.max(F.struct("attempted_at", "ok", "payload")).alias("x"))
    land_payloads(
        latest.select("feed", "request_date", F.col("x.ok").alias("ok"), F.col("x.payload").alias("payload")),
        landing_dir,
    )
    return audit_landing_folder(manifest, spark, landing_dir)
