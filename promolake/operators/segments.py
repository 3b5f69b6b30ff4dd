"""Customer segments by how recently, how often and for how much customers bought."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("days_since", "buying_days", "spent")


def customer_measures(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per customer: days from the last purchase to the calendar's end, days with purchases, and amount spent.

    Sales without a customer or a calendar day are left out. They are summed per customer and
    day first, so a very busy customer is no burden to one task.
    """
    today = calendar.agg(F.max("the_date")).scalar()
    daily = (
        sales.where(F.col("customer_id").isNotNull())
        .join(calendar.select("time_id", "the_date"), "time_id")
        .groupBy("customer_id", "the_date")
        .agg(F.sum("store_sales").alias("sales"))
    )
    return daily.groupBy("customer_id").agg(
        F.datediff(today, F.max("the_date")).alias("days_since"),
        F.count(F.lit(1)).alias("buying_days"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,4)").alias("spent"),
    )


def segment_customers(measures: DataFrame, segments: int = 5) -> DataFrame:
    """Add each customer's ``segment``, 1 being the one that spends most on average.

    The segments are k-means clusters of the three measures, each divided by its standard
    deviation. ``measures`` is a stored result of ``customer_measures``, since it is read once
    an iteration. With fewer different customers than segments, some numbers do not occur.
    """
    spread = measures.agg(*[F.stddev(c).alias(c) for c in MEASURES]).first()
    if measures.isEmpty():
        return measures.withColumn("segment", F.lit(None).cast("int"))
    # A measure without any spread tells no customers apart.
    scaled = measures.withColumns({
        f"_{c}": F.col(c).cast("double") / (spread[c] or 1.0) for c in MEASURES
    })
    points = VectorAssembler(inputCols=[f"_{c}" for c in MEASURES], outputCol="_point").transform(scaled)
    # The block solver fails where there are fewer different points than clusters.
    means = KMeans(k=segments, featuresCol="_point", predictionCol="_cluster", solver="row", maxIter=300, tol=1e-6, seed=1)
    model = means.fit(points)
    centres = model.clusterCenters()
    by_spending = sorted(range(len(centres)), key=lambda k: -centres[k][MEASURES.index("spent")])
    numbers = F.array(*[F.lit(by_spending.index(k) + 1) for k in range(len(centres))])
    return model.transform(points).select("customer_id", *MEASURES, F.get(numbers, F.col("_cluster")).alias("segment"))
