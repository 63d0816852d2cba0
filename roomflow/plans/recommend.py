"""Renter-facing jobs over the merged listings, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import recommend as rec
from ..settings import COUNT_COLUMNS
from .merge_and_dashboards import merged_listings

# What searching and scoring read of a listing.
SCORED_COLUMNS = ("room_id", "platform", "floor", "area", "deposit", "rent", "address", "direction",
                  *COUNT_COLUMNS, "nearest_store_distance", "nearest_cafe_distance")


def monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.with_monthly_cost(merged_listings(spark, data_dir))


def amenity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.with_amenity_points(merged_listings(spark, data_dir))


def search_listings(spark: SparkSession, data_dir: str,
                    criteria: rec.Criteria = rec.Criteria()) -> DataFrame:
    return rec.search_listings(merged_listings(spark, data_dir), criteria)


def score_recommendations(spark: SparkSession, data_dir: str,
                          criteria: rec.Criteria = rec.Criteria()) -> DataFrame:
    scored = rec.score_recommendations(search_listings(spark, data_dir, criteria))
    return scored.select(*rec.SCORE_COLUMNS)


def recommend_top_k(spark: SparkSession, data_dir: str, k: int = 20,
                    criteria: rec.Criteria = rec.Criteria()) -> DataFrame:
    scored = rec.score_recommendations(search_listings(spark, data_dir, criteria))
    return rec.recommend(scored, k)


def recommend_for_renters(spark: SparkSession, data_dir: str, saved: DataFrame, renter: str, k: int = 20) -> DataFrame:
    """The night's recommendations for all ``saved`` searches over the merged listings."""
    return rec.recommend_for_all(merged_listings(spark, data_dir, SCORED_COLUMNS), saved, renter, k)
