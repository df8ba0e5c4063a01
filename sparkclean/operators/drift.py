"""How far the values of a day have drifted from those of the weeks before.

A day is stored as a summary: its number of values and a fixed number of evenly spaced
quantiles. Later days are compared with the summaries alone. The values of a day that
arrive later make a further summary of that day; all summaries of a day count together.

The share of a day's values up to any number is known from its quantiles to within
0.55 %, so the largest difference between two such shares is right to within 1.1 %.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = 100
#: The rank of a quantile is right to within this part of the values.
_ACCURACY = 2000
BASELINE_DAYS = 28


def day_summaries(rows: DataFrame, day: Column, measures: dict[str, Column]) -> DataFrame:
    """(measure, order_date, value_count, quantiles) for each measure and day with values; nulls are left out."""
    cells = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in measures.items()])
    points = F.array(*[F.lit((i + 0.5) / QUANTILES) for i in range(QUANTILES)])
    return rows.select(day.alias("order_date"), F.inline(cells)).filter("value IS NOT NULL").groupBy("measure", "order_date").agg(
        F.count(F.lit(1)).alias("value_count"), F.percentile_approx("value", points, _ACCURACY).alias("quantiles")
    )


def drift(summaries: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """(measure, order_date, value_count, baseline_count, drift) for every day with values.

    drift is the largest difference, over all numbers, between the share of the day's values
    up to that number and the same share of the ``days`` days before; null without such days.
    """
    counts = summaries.groupBy("measure", "order_date").agg(F.sum("value_count").alias("value_count"))
    place = ["measure", "order_date"]
    later = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("age")
    near = summaries.select("measure", F.col("order_date").alias("_from"), F.col("value_count").alias("_n"), "quantiles", later)
    near = near.withColumn("order_date", F.date_add("_from", F.col("age"))).join(counts, place)
    base = near.groupBy(*place).agg(F.coalesce(F.sum(F.when(F.col("age") > 0, F.col("_n"))), F.lit(0)).alias("baseline_count"))

    weight = F.col("_n") / F.size("quantiles")
    steps = near.select(*place, (F.col("age") == 0).alias("own"), weight.alias("weight"), F.explode("quantiles").alias("value"))
    steps = steps.groupBy(*place, "value").agg(
        F.sum(F.when(F.col("own"), F.col("weight")).otherwise(0.0)).alias("own"),
        F.sum(F.when(F.col("own"), 0.0).otherwise(F.col("weight"))).alias("base"),
    )
    upto = Window.partitionBy(*place).orderBy("value")
    steps = steps.join(counts, place).join(base, place).filter("baseline_count > 0")
    gap = F.abs(F.sum("own").over(upto) / F.col("value_count") - F.sum("base").over(upto) / F.col("baseline_count"))
    largest = steps.select(*place, gap.alias("gap")).groupBy(*place).agg(F.least(F.max("gap"), F.lit(1.0)).alias("drift"))
    return counts.join(base, place).join(largest, place, "left").select(*place, "value_count", "baseline_count", "drift")
