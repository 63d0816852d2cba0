"""What a listing's rent should be, judging by comparable listings.

Rooms are dealt to folds by their id, and a forest trained on all other folds
prices each fold. So no room is priced by a model that has seen it, not even
under another price or on the other feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import floor_level
from ..session import checkpointed
from ..settings import COUNT_COLUMNS, DISTRICTS, FLOOR_LEVELS, SEED

NUMERIC = ("area", "deposit", "maintenance_fee", "latitude", "longitude", *COUNT_COLUMNS)
FOLDS = 3


def _features(rows: DataFrame) -> DataFrame:
    """Numbers, with NULL below every value, and one indicator per district and floor level."""
    level = floor_level("floor")
    return rows.select(
        "*", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"x_{c}") for c in NUMERIC],
        *[F.coalesce((c == v).cast("double"), F.lit(0.0)).alias(f"x_{v}")
          for c, values in ((F.col("district"), DISTRICTS), (level, FLOOR_LEVELS)) for v in values])


def estimate_rents(clean: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """room_id, rent, expected_rent and gap of clean listings with a rent, an area and a deposit.

    Rows are sorted before training, so that equal input gives equal
    estimates. Where all rows belong to one fold there is nothing to compare
    with, and expected_rent is NULL.
    """
    rows = _features(clean.where("rent is not null and area is not null and deposit is not null")
                     .withColumn("fold", F.pmod(F.xxhash64("room_id", F.lit(seed)), F.lit(folds)).cast("int")))
    inputs = [c for c in rows.columns if c.startswith("x_")]
    rows = checkpointed(rows.repartition("room_id").sortWithinPartitions("room_id", "rent", *inputs))
    forest = RandomForestRegressor(featuresCol="features", labelCol="rent", predictionCol="expected_rent", numTrees=30,
                                   maxDepth=10, featureSubsetStrategy="onethird", subsamplingRate=0.8, seed=seed,
                                   maxMemoryInMB=512)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), forest])
    priced = []
    for fold in range(folds):
        own, others = rows.where(F.col("fold") == fold), rows.where(F.col("fold") != fold)
        priced.append(own.withColumn("expected_rent", F.lit(None).cast("double")) if others.isEmpty()
                      else pipeline.fit(others).transform(own))
    columns = ["room_id", "rent", "expected_rent", (F.col("rent") - F.col("expected_rent")).alias("gap")]
    return reduce(DataFrame.union, [p.select(*columns) for p in priced])
