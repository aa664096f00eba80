"""Next-day AQI forecast per region, learned from the daily and hourly layers.

Features per region and day, all computed with windows partitioned by
region (a region's history is one row per day, so no window holds more than
the days of one site):

* the day's AQI and the two days before (``lag``), and the mean of the last
  seven days;
* the day's five average sub-indices;
* from the hourly layer: the day's peak hourly AQI, the AQI of its last
  reported hour and the number of hours reported;
* the ISO weekday of the day being forecast.

The label is the next calendar day's AQI.  A linear regression
(``pyspark.ml``) is trained on the earlier days and scored on the most
recent ``holdout_fraction`` of days; its held-out error is reported next to
that of the persistence forecast (tomorrow equals today).  The fitted model
then forecasts the day after each region's latest day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import iso_weekday
from airshed.storage import stored

FEATURES = (
    "aqi",
    "aqi_lag1",
    "aqi_lag2",
    "aqi_mean7",
    "pm10_avg",
    "pm25_avg",
    "o3_avg",
    "co_avg",
    "so2_avg",
    "peak_hour_aqi",
    "last_hour_aqi",
    "hours",
    "next_weekday",
)


def forecast_features(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """One row per region and day with the features and (when known) the next day's AQI."""
    per_day_hours = hourly.groupBy("measurement_date", "region").agg(
        F.max("aqi").alias("peak_hour_aqi"),
        F.max(F.struct("measurement_time", "aqi")).getField("aqi").alias("last_hour_aqi"),
        F.count(F.lit(1)).cast("double").alias("hours"),
    )
    w = Window.partitionBy("region").orderBy("measurement_date")
    last7 = Window.partitionBy("region").orderBy(F.unix_date("measurement_date")).rangeBetween(-6, 0)
    next_day = F.date_add("measurement_date", 1)
    base = daily.join(per_day_hours, ["measurement_date", "region"], "left")
    return base.select(
        "region",
        "measurement_date",
        "aqi",
        F.coalesce(F.lag("aqi", 1).over(w), F.col("aqi")).alias("aqi_lag1"),
        F.coalesce(F.lag("aqi", 2).over(w), F.col("aqi")).alias("aqi_lag2"),
        F.avg("aqi").over(last7).alias("aqi_mean7"),
        "pm10_avg",
        "pm25_avg",
        "o3_avg",
        "co_avg",
        "so2_avg",
        F.coalesce("peak_hour_aqi", F.lit(0.0)).alias("peak_hour_aqi"),
        F.coalesce("last_hour_aqi", F.lit(0.0)).alias("last_hour_aqi"),
        F.coalesce("hours", F.lit(0.0)).alias("hours"),
        iso_weekday(next_day).cast("double").alias("next_weekday"),
        F.when(F.lead("measurement_date", 1).over(w) == next_day, F.lead("aqi", 1).over(w)).alias("label"),
    )


def daily_aqi_forecast(daily: DataFrame, hourly: DataFrame, holdout_fraction: float = 0.2) -> DataFrame:
    """Per region: forecast AQI for the day after its latest day, with held-out model errors.

    Columns: region, last_date, forecast_date, last_aqi, predicted_aqi,
    model_rmse and persistence_rmse (both over the held-out days of all
    regions), train_rows, holdout_rows.
    """
    feats = stored(forecast_features(daily, hourly), "forecast-features")
    labelled = feats.where(F.col("label").isNotNull())
    cut = labelled.agg(
        F.percentile_approx(F.unix_date("measurement_date"), 1.0 - holdout_fraction).alias("cut")
    ).first()["cut"]
    train = labelled.where(F.unix_date("measurement_date") < F.lit(cut)) if cut is not None else labelled
    holdout = labelled.where(F.unix_date("measurement_date") >= F.lit(cut)) if cut is not None else labelled.limit(0)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="skip"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0),
        ]
    ).fit(train)
    scored = model.transform(holdout)
    errors = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.col("aqi") - F.col("label")) ** 2)).alias("persistence_rmse"),
        F.count(F.lit(1)).alias("holdout_rows"),
    ).first()
    latest = feats.withColumn(
        "_last", F.max("measurement_date").over(Window.partitionBy("region"))
    ).where(F.col("measurement_date") == F.col("_last"))
    predicted = model.transform(latest)
    train_rows = train.count()
    return predicted.select(
        "region",
        F.col("measurement_date").alias("last_date"),
        F.date_add("measurement_date", 1).alias("forecast_date"),
        F.col("aqi").alias("last_aqi"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_aqi"),
        F.lit(errors["model_rmse"]).cast("double").alias("model_rmse"),
        F.lit(errors["persistence_rmse"]).cast("double").alias("persistence_rmse"),
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.lit(errors["holdout_rows"]).cast("bigint").alias("holdout_rows"),
    )
