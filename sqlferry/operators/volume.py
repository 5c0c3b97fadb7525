"""Detect row count anomalies that suggest an incomplete or duplicated load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.names import column

_DAYS_PER_WEEK = 7
_MIN_EXPECTED_COUNT = 0.01


def score_daily_volume(
    df: DataFrame,
    group_col: str,
    timestamp_col: str,
    scored_days: int = 28,
    abs_tolerance: float = 2.5,
    num_stddevs: float = 4.0,
) -> DataFrame:
    """Compare each group's daily row counts for the table's last ``scored_days`` days to a forecast from earlier days.

    The model fits one least-squares line per group and weekday, treating days without rows as 0. A count is
    ``unusual`` if it deviates by more than ``abs_tolerance`` plus ``num_stddevs`` Poisson standard deviations. The
    output has ``group_col``, ``day``, ``actual_rows``, ``expected_rows`` and ``unusual``, for weekdays with at least
    two training days.

    Days without rows contribute nothing to the sums over counts, and the sums over days have a closed form, so no
    cross join of all groups and days is needed.
    """
    day, count = F.col("day"), F.col("count")
    dated_df = df.select(
        column(group_col), F.unix_date(column(timestamp_col).cast("date")).alias("day")
    )
    first_day, last_day = (
        bound or 0 for bound in dated_df.agg(F.min(day), F.max(day)).first()
    )
    first_scored_day = last_day - scored_days + 1

    def aggregate_training_sums(weekday: int) -> Column:
        is_training_day = (day < first_scored_day) & (
            F.pmod(day - first_day, F.lit(_DAYS_PER_WEEK)) == weekday
        )
        training_count = F.when(is_training_day, count).otherwise(0)
        return F.struct(
            F.sum(training_count).alias("rows"),
            F.sum(training_count * (day - first_day)).alias("moment"),
        )

    group_stats_df = (
        dated_df.dropna()
        .groupBy(column(group_col), day)
        .count()
        .groupBy(column(group_col))
        .agg(
            F.array(*map(aggregate_training_sums, range(_DAYS_PER_WEEK))).alias("sums"),
            F.map_from_entries(
                F.collect_list(F.when(day >= first_scored_day, F.struct(day, count)))
            ).alias("scored"),
        )
    )

    weekday = F.pmod(day - first_day, F.lit(_DAYS_PER_WEEK))
    training_weeks = F.ceil(
        (first_scored_day - first_day - weekday) / _DAYS_PER_WEEK
    ).cast("double")
    mean_day = weekday + _DAYS_PER_WEEK * (training_weeks - 1) / 2
    day_sum_of_squares = (
        _DAYS_PER_WEEK**2 * training_weeks * (training_weeks * training_weeks - 1) / 12
    )
    training_sums = F.col("sums")[weekday]
    slope = F.try_divide(
        training_sums["moment"] - mean_day * training_sums["rows"], day_sum_of_squares
    )
    forecast = F.try_divide(training_sums["rows"], training_weeks) + slope * (
        day - first_day - mean_day
    )

    actual = F.col("actual_rows")
    expected = F.col("expected_rows")
    return (
        group_stats_df.withColumn(
            "day", F.explode(F.sequence(F.lit(first_scored_day), F.lit(last_day)))
        )
        .filter(training_weeks >= 2)
        .select(
            column(group_col),
            F.date_from_unix_date(day).alias("day"),
            F.coalesce(F.try_element_at("scored", day), F.lit(0)).alias("actual_rows"),
            F.greatest(forecast, F.lit(_MIN_EXPECTED_COUNT)).alias("expected_rows"),
        )
        .withColumn(
            "unusual",
            F.abs(actual - expected) > abs_tolerance + num_stddevs * F.sqrt(expected),
        )
    )
