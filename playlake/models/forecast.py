"""A top-down forecast of daily plays per listener location.

Daily counts for a single location are too noisy to estimate weekly seasonality, so it is estimated
from all plays and scaled by each location's share. Both estimates are exponentially smoothed.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.activity import filter_plays
from playlake.functions.clock import midnight_ms, utc_day
from playlake.storage.workspace import materialize

HALF_LIFE_DAYS = 56


def forecast_plays(events: DataFrame, first_day: date, n_days: int = 28) -> DataFrame:
    """Return `forecast` and `actual` plays per location and day, fit on data before `first_day`."""
    end_date = first_day + timedelta(days=n_days)
    plays = filter_plays(events, "location").filter(F.col("ts") < midnight_ms(end_date))
    daily = plays.groupBy("location", utc_day("ts").alias("day")).agg(
        F.count("*").alias("actual")
    )
    daily = materialize(daily, "daily-plays")

    weight = F.pow(0.5, F.datediff(F.lit(first_day), "day") / HALF_LIFE_DAYS)
    history = daily.filter(F.col("day") < first_day).withColumn("weight", weight)
    volume = F.sum(F.col("actual") * F.col("weight")).alias("volume")
    weekday_rates = _weekday_play_rates(history.groupBy("day", "weight").agg(volume))

    forecast_days = F.explode(
        F.sequence(F.lit(first_day), F.date_sub(F.lit(end_date), 1))
    )
    expected = history.groupBy("location").agg(volume).withColumn("day", forecast_days)
    observed = daily.filter(F.col("day") >= first_day)
    return expected.join(observed, ["location", "day"], "left").select(
        "location",
        "day",
        F.coalesce("actual", F.lit(0)).alias("actual"),
        (F.col("volume") * F.lit(weekday_rates)[F.weekday("day")]).alias("forecast"),
    )


def _weekday_play_rates(daily: DataFrame) -> list[float]:
    """Return each weekday's weighted mean plays divided by total volume, from Monday to Sunday."""
    weekdays = (
        daily.groupBy(F.weekday("day")).agg(F.sum("volume"), F.sum("weight")).collect()
    )
    total_volume = sum(volume for _, volume, _ in weekdays)
    rates = {
        weekday: volume / weight / total_volume
        for weekday, volume, weight in weekdays
        if weight
    }
    return [rates.get(weekday, 0.0) for weekday in range(7)]
