"""Monthly visits of every region for the months to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Yearly growth of all regions together is taken to lie in this range.
GROWTH = (0.5, 2.0)


def forecast_regions(visits: DataFrame, months: int = 12) -> DataFrame:
    """``region, year, month, forecast`` for the ``months`` that follow the latest month in ``visits``.

    A region's mean month over the last year is multiplied by the growth of all
    regions from the year before to the last one, and by the season of the
    calendar month: its mean share of all visits in complete years. Growth and season come from
    all regions together because single regions have too few visits to tell
    them from chance. Months without rows count as 0. The visits are reduced to
    one row per region and month first; all that follows works on that small table.
    """
    number = F.col("year") * 12 + F.col("month") - 1
    monthly = visits.groupBy("region", number.alias("m")).agg(F.sum("visit_count").cast("double").alias("visits"))
    latest = monthly.select(F.max("m")).scalar()
    years_back = F.floor((latest - F.col("m")) / 12).cast("int")
    in_last_year = F.when(years_back == 0, F.col("visits")).otherwise(0.0)

    totals = monthly.groupBy("m").agg(F.sum("visits").alias("visits"))
    growth = totals.select(F.sum(in_last_year) / F.nullif(F.sum(F.when(years_back == 1, F.col("visits"))), F.lit(0.0))).scalar()
    bounded = F.least(F.greatest(F.coalesce(growth, F.lit(1.0)), F.lit(GROWTH[0])), F.lit(GROWTH[1]))

    # The first year counts as complete only when the earliest month begins it.
    first = totals.select(F.min("m")).scalar()
    complete = F.floor((latest - first + 1) / 12)
    yearly = totals.withColumn("back", years_back).where(F.col("back") < complete)
    share = F.col("visits") / F.nullif(F.sum("visits").over(Window.partitionBy("back")), F.lit(0.0))
    seasons = (
        yearly.withColumn("share", share)
        .groupBy((F.col("m") % 12 + 1).cast("int").alias("month"))
        .agg((12 * F.sum("share") / F.first(complete)).alias("season"))
    )

    ahead = F.explode(F.sequence(latest + 1, latest + months)).alias("m")
    levels = monthly.groupBy("region").agg((F.sum(in_last_year) / 12).alias("level"))
    wanted = levels.select("region", "level", ahead).select(
        "region", F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("month"), "level"
    )
    # Without a complete year every month is alike; with one, a month that never had visits expects none.
    season = F.when(complete >= 1, F.coalesce("season", F.lit(0.0))).otherwise(1.0)
    return wanted.join(seasons, "month", "left").select("region", "year", "month", (F.col("level") * bounded * season).alias("forecast"))
