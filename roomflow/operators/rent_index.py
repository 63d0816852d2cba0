"""Chained rent index per district over the daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scoring import deposit_and_rents
from ..functions.text import assign_district
from ..settings import OTHER


def rent_index(snapshots: DataFrame) -> DataFrame:
    """How rents move from snapshot to snapshot in each district; the first day is 100.

    Only rooms on offer in a district on both days move its index, by the
    ratio of their summed costs, so rooms that come or go do not. A room's
    cost is the lowest deposit plus 240 monthly rents among its rows of the
    day. A day without such rooms, or with a sum of 0 before, changes nothing.
    """
    days = snapshots.select("snapshot_date").distinct()
    numbers = days.select("snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("number"),
                          F.count("*").over(Window.partitionBy()).alias("days"))
    costs = (snapshots.select("room_id", "snapshot_date", assign_district("address").alias("district"),
                              deposit_and_rents("deposit", "rent").alias("cost"))
             .where((F.col("district") != OTHER) & F.col("cost").isNotNull())
             .groupBy("district", "room_id", "snapshot_date").agg(F.min("cost").alias("cost"))
             .join(F.broadcast(numbers), "snapshot_date"))
    by_day = Window.partitionBy("district", "room_id").orderBy("number")
    before = F.when(F.lag("number").over(by_day) == F.col("number") - 1, F.lag("cost").over(by_day))
    moves = costs.withColumn("before", before).groupBy("district", "number").agg(
        F.count("before").alias("matched"), F.any_value("days").alias("days"),
        F.sum(F.when(F.col("before").isNotNull(), F.col("cost"))).cast("double").alias("now"),
        F.sum("before").cast("double").alias("before"))
    every_day = moves.groupBy("district").agg(F.any_value("days").alias("days")).select(
        "district", F.explode(F.sequence(F.lit(1), F.col("days").cast("int"))).alias("number"))
    factor = F.when(F.col("before") != 0, F.col("now") / F.col("before")).otherwise(1.0)
    chained = F.product(factor).over(Window.partitionBy("district").orderBy("number"))
    return (every_day.join(moves.drop("days"), ["district", "number"], "left")
            .join(F.broadcast(numbers.drop("days")), "number")
            .select("district", "snapshot_date", F.coalesce("matched", F.lit(0).cast("long")).alias("matched"),
                    (100 * chained).alias("rent_index")))
