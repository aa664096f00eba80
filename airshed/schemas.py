"""Declared schemas of every table the library reads or writes.

Nothing is inferred: readers pass these schemas to Spark, and writers select
columns in this order so stored layers are stable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five scored sub-indices, in the order that breaks ties between them.
SUB_INDICES = ("pm10", "pm25", "o3", "co", "so2")
# Their display labels, in the same order.
POLLUTANT_LABELS = ("PM10", "PM2.5", "O3", "CO", "SO2")
# All measures carried by the PSI feed (psi and no2 are carried, never scored).
PSI_MEASURES = ("psi", "pm10", "pm25", "o3", "co", "so2", "no2")
# The single measure of the PM2.5 feed.
PM25_MEASURES = ("pm25_hourly",)

LINEAGE = ("source_file", "source_md5", "load_ts")


_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def ddl(spec: str) -> T.StructType:
    """Build a nullable StructType from a flat ``name type, ...`` list."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


PSI_RAW = ddl(
    "reading_date date, ts timestamp_ntz, region string, latitude double, longitude double, "
    "updated_at timestamp_ntz, psi double, pm10 double, pm25 double, o3 double, co double, "
    "so2 double, no2 double, source_file string, source_md5 string, load_ts timestamp"
)
PM25_RAW = ddl(
    "reading_date date, ts timestamp_ntz, region string, latitude double, longitude double, "
    "updated_at timestamp_ntz, pm25_hourly double, source_file string, source_md5 string, "
    "load_ts timestamp"
)
PSI_STAGED = ddl(
    "source_file string, line_number int, timestamp string, region string, latitude string, "
    "longitude string, psi string, pm10 string, pm25 string, o3 string, co string, so2 string, "
    "no2 string"
)
PM25_STAGED = ddl(
    "source_file string, line_number int, timestamp string, region string, latitude string, "
    "longitude string, pm25_hourly string"
)
LANDED_FILES = ddl(
    "path string, feed string, day date, content string, length bigint, modification_time timestamp"
)
FETCH_LOG = ddl(
    "attempt_id bigint, batch string, feed string, request_date date, attempted_at timestamp, "
    "http_status int, error string, payload_bytes bigint, landed_path string"
)
SITES = ddl(
    "region string, area string, latitude double, longitude double, opened_on date, closed_on date"
)

UNIFIED = ddl(
    "reading_date date, ts timestamp_ntz, region string, latitude double, longitude double, "
    "pm25_hourly double, psi double, pm10 double, pm25 double, o3 double, co double, so2 double, "
    "no2 double"
)
WIDE = ddl(
    "reading_date date, ts timestamp_ntz, region string, latitude double, longitude double, "
    "year int, month int, quarter int, day int, hour int, pm25_hourly double, psi double, "
    "pm10 double, pm25 double, o3 double, co double, so2 double, no2 double, "
    "prominent_pollutant string, aqi double"
)
DATE_DIM = ddl(
    "date_key string, measurement_time timestamp_ntz, year int, month int, quarter int, day int, "
    "hour int, day_of_week int"
)
LOCATION_DIM = ddl("location_key string, latitude double, longitude double, region string")
FACT = ddl(
    "date_key string, location_key string, reading_date date, pm10 double, pm25 double, o3 double, "
    "co double, so2 double, prominent_pollutant string, aqi double"
)
HOURLY = ddl(
    "measurement_date date, measurement_time timestamp_ntz, region string, pm10_avg double, "
    "pm25_avg double, o3_avg double, co_avg double, so2_avg double, prominent_pollutant string, "
    "aqi double"
)
DAILY = ddl(
    "measurement_date date, region string, pm10_avg double, pm25_avg double, o3_avg double, "
    "co_avg double, so2_avg double, prominent_pollutant string, aqi double"
)
# Readings per date that use a key of a dimension.
TIME_USE = ddl("reading_date date, ts timestamp_ntz, readings bigint")
LOCATION_USE = ddl("reading_date date, latitude double, longitude double, region string, readings bigint")

RAW_TABLES = {"psi_readings": PSI_RAW, "pm25_readings": PM25_RAW}
SOURCE_TABLES = {
    "psi_readings": PSI_RAW,
    "pm25_readings": PM25_RAW,
    "psi_staged": PSI_STAGED,
    "pm25_staged": PM25_STAGED,
    "landed_files": LANDED_FILES,
    "backfill_files": LANDED_FILES,
    "fetch_log": FETCH_LOG,
    "sites": SITES,
}

# Stored layers: schema and the date column each is partitioned by (None for
# the two small dimensions, which are stored whole).
LAYERS = {
    "unified": (UNIFIED, "reading_date"),
    "wide": (WIDE, "reading_date"),
    "fact": (FACT, "reading_date"),
    "hourly": (HOURLY, "measurement_date"),
    "daily": (DAILY, "measurement_date"),
    "time_use": (TIME_USE, "reading_date"),
    "location_use": (LOCATION_USE, "reading_date"),
    "date_dim": (DATE_DIM, None),
    "location_dim": (LOCATION_DIM, None),
}


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
