"""Forecast hourly action counts per city for the next week.

The forecast is a city's baseline daily volume, times the hour's share of the global daily profile,
times a weekday factor. If a city's count for an hour is consistently above or below this pooled
estimate, as with a local peak, the city's own hourly baseline is used instead. Likewise, an hour of
the week that spikes in most weeks uses its own hour-of-week baseline.

Baselines are medians over all days of history, so they capture recurring peaks in full but are
robust to outliers such as sales, outages and duplicate deliveries. Each day is weighted by its
number of hours with traffic, which suppresses spurious days caused by misconfigured clocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, expr, lit, percentile

from shoptrail.functions.clock import HOUR, time_bucket, from_epoch_seconds
from shoptrail.models.training import HELD_OUT_DAYS, find_holdout_cutoff
from shoptrail.operators.actions import drop_nulls
from shoptrail.sources.scratch import materialize

# Lower and upper quantiles that bound the normal range of a city's hourly count across days.
_RARELY_BELOW, _RARELY_ABOVE = 0.1, 0.9
# Spike threshold for an hour of the week: multiplier * (expected count + actions per visit).
_FAR_OUT, _VISIT = 3, 15


def forecast_traffic(actions: DataFrame) -> DataFrame:
    """Forecast each hour of the holdout week, alongside actual and previous-week counts."""
    actions, cutoff = find_holdout_cutoff(actions)
    hourly_counts = materialize(
        drop_nulls(actions, "city_id", "ts")
        .groupBy("city_id", time_bucket("ts", HOUR).alias("hour"))
        .count()
    )
    previous_week = hourly_counts.selectExpr(
        "city_id", "hour + 7 * 24 AS hour", "count AS earlier"
    )
    return (
        forecast(hourly_counts.filter(col("hour") < cutoff * 24), cutoff)
        .join(hourly_counts, ["city_id", "hour"], "left")
        .join(previous_week, ["city_id", "hour"], "left")
        .select(
            "city_id",
            from_epoch_seconds(f"hour * {HOUR}").alias("hour_start"),
            expr("nvl(count, 0) AS actual_count"),
            expr("nvl(earlier, 0) AS week_before_count"),
            "forecast_count",
        )
    )


def forecast(history: DataFrame, first_day: int) -> DataFrame:
    """Forecast the week starting on ``first_day`` from each city's ``count`` per epoch ``hour``."""
    hourly = history.selectExpr(
        "city_id", "floor(hour / 24) day", "pmod(hour, 24) clock", "count"
    )
    counts_by_hour = array(
        *(expr(f"sum(if(clock = {hour}, count, 0))") for hour in range(24))
    )
    global_daily = materialize(
        hourly.groupBy("day").agg(counts_by_hour.alias("counts"), F.count("*"))
    )
    global_daily = global_daily.toDF("day", "counts", "weight")
    total_weight, *medians = global_daily.agg(
        F.sum("weight"), *_weighted_quantiles("counts", 0.5)
    ).first()
    hourly_profile = [
        count / sum(medians) if any(medians) else 1 / 24 for count in medians
    ]

    # A city's medians cover only its active days, so they are scaled by those days' weighted share.
    city_stats = (
        hourly.groupBy("city_id", "day")
        .agg(counts_by_hour.alias("counts"), F.sum("count").alias("volume"))
        .join(global_daily.drop("counts"), "day")
        .groupBy("city_id")
        .agg(
            (F.sum("weight") / (total_weight or 1)).alias("presence"),
            F.count("*").alias("days"),
            percentile("volume", 0.5, col("weight")).alias("volume"),
            array(
                *_weighted_quantiles("counts", [_RARELY_BELOW, 0.5, _RARELY_ABOVE])
            ).alias("own"),
        )
    )
    hour_of_week_stats = history.groupBy(
        "city_id", expr("pmod(hour, 7 * 24) AS week_hour")
    ).agg(
        expr("count(*) AS weeks"),
        expr("median(count) AS weekly"),
        expr(f"percentile_disc({_RARELY_BELOW}) WITHIN GROUP (ORDER BY count) AS low"),
    )
    baseline = (
        "presence * factor * if(pooled BETWEEN seen[0] AND seen[2], pooled, seen[1])"
    )
    is_weekly_peak = f"weeks > greatest(days / 14, 1) AND low > {_FAR_OUT} * (daily / presence + {_VISIT})"
    factors = _weekday_factors(global_daily, medians)
    horizon_factors = [
        factors.get((first_day + offset) % 7, 1.0) for offset in range(HELD_OUT_DAYS)
    ]
    return (
        city_stats.withColumns(
            {"rhythm": lit(hourly_profile), "week": lit(horizon_factors)}
        )
        .selectExpr("*", "posexplode(own) AS (clock, seen)")
        .selectExpr(
            "*",
            "volume * rhythm[clock] AS pooled",
            "posexplode(week) AS (ahead, factor)",
        )
        .selectExpr(
            "*", f"({first_day}L + ahead) * 24 + clock AS hour", f"{baseline} AS daily"
        )
        .withColumn("week_hour", expr("pmod(hour, 7 * 24)"))
        .join(hour_of_week_stats, ["city_id", "week_hour"], "left")
        .selectExpr(
            "city_id",
            "hour",
            f"if({is_weekly_peak}, presence * weekly, daily) AS forecast_count",
        )
    )


def _weighted_quantiles(
    counts_col: str, quantiles: float | list[float]
) -> list[Column]:
    """Build aggregates for the weighted quantiles of each hour of day's count across days."""
    return [
        percentile(col(counts_col)[hour], quantiles, col("weight"))
        for hour in range(24)
    ]


def _weekday_factors(
    global_daily: DataFrame, medians: list[float | None]
) -> dict[int, float]:
    """Return each weekday's weighted median ratio of hourly counts to the hour-of-day baseline."""
    baseline = lit([count or 0.0 for count in medians])[col("clock")]
    ratio = col("count") / baseline
    weight = ceil(col("weight") * baseline)
    return dict(
        global_daily.selectExpr("day", "weight", "posexplode(counts) AS (clock, count)")
        .filter(baseline > 0)
        .groupBy(expr("pmod(day, 7)"))
        .agg(percentile(ratio, 0.5, weight))
        .collect()
    )
