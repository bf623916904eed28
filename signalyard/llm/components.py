"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.session import scratch_path


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``links`` (x, y) in any direction -> (id, component): for every id with
    a smaller one in its component, the component's smallest id.

    Each round hangs the neighbours of every id on the smallest of them, first
    the larger neighbours, then the smaller ones. The links are written between
    rounds. A few rounds turn any component into a star, and a hub with very
    many neighbours only takes part in minima and joins."""
    spark = links.sparkSession
    path = scratch_path(spark, "links")
    links.where("x <> y").select("x", "y").distinct().write.parquet(path)
    links = spark.read.schema("x long, y long").parquet(path)
    # Often every x has one y, which is no x itself: stars, whatever their centres.
    ends = links.select(F.col("x").alias("id"), F.lit(1).alias("n")).unionByName(
        links.select(F.col("y").alias("id"), F.lit(2).alias("n")).distinct())
    if ends.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        stars = links.groupBy("y").agg(F.least(F.min("x"), F.first("y")).alias("component"))
        members = links.unionByName(stars.select(F.col("y").alias("x"), "y"))
        return members.join(stars, "y").select(F.col("x").alias("id"), "component").where("id <> component")
    downward = (links.where("x <> y")
                .select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")))
    while True:
        path = scratch_path(spark, "links")
        downward.distinct().write.parquet(path)
        downward = spark.read.schema("x long, y long").parquet(path)
        # A star forest: no id has two smaller neighbours or a neighbour that
        # has a smaller one itself.
        parents = downward.groupBy("x").agg(F.count(F.lit(1)).alias("n"))
        loose = parents.where("n > 1").select("x").unionByName(
            downward.select(F.col("y").alias("x")).join(parents, "x", "left_semi"))
        if loose.isEmpty():
            return downward.select(F.col("x").alias("id"), F.col("y").alias("component"))
        both = downward.unionByName(downward.select(F.col("y").alias("x"), F.col("x").alias("y")))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.first("x")).alias("low"))
        large = (both.where("y > x").join(least, "x")
                 .select(F.col("y").alias("x"), F.col("low").alias("y")).distinct())
        # The least one hangs x on itself, the others hang on the least one.
        low = F.min("y").over(Window.partitionBy("x"))
        downward = (large.withColumn("low", low)
                    .select(F.when(F.col("y") == F.col("low"), F.col("x")).otherwise(F.col("y")).alias("x"),
                            F.col("low").alias("y")))
