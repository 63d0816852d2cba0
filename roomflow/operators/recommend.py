"""Search, score and rank listings for a renter's criteria."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scoring import amenity_points, monthly_cost, price_key
from ..session import checkpointed
from ..settings import FACILITY_KINDS
from .ranking import rank_by, rank_within

# Slider ends of the search form: a limit at the end means no limit.
DEPOSIT_SLIDER_END = 30_000
RENT_SLIDER_END = 200


@dataclass(frozen=True)
class Criteria:
    """A renter's search: neighbourhood text, area and budget ranges, facilities."""

    text: str = "관악구"
    area_min: float = 16
    area_max: float = 40
    deposit_max: int = 1000
    rent_max: int = 60
    required: Sequence[str] = field(default=("subway", "store"))
    exclude_floors: bool = True


def search_listings(merged: DataFrame, c: Criteria = Criteria()) -> DataFrame:
    """Merged listings meeting every criterion; NULL fails a range or facility test."""
    cond = F.col("address").contains(c.text) & F.col("area").between(c.area_min, c.area_max)
    if c.deposit_max < DEPOSIT_SLIDER_END:
        cond = cond & (F.col("deposit") <= c.deposit_max)
    else:
        cond = cond & F.col("deposit").isNotNull()
    if c.rent_max < RENT_SLIDER_END:
        cond = cond & (F.col("rent") <= c.rent_max)
    else:
        cond = cond & F.col("rent").isNotNull()
    for kind in c.required:
        cond = cond & (F.col(f"{kind}_count") > 0)
    if c.exclude_floors:
        floor = F.col("floor")
        cond = cond & (floor.isNull() | ~(floor.contains("옥탑") | floor.contains("반지")))
    return merged.where(cond)


def with_monthly_cost(merged: DataFrame) -> DataFrame:
    return merged.select("room_id", "platform", monthly_cost().alias("monthly_cost"))


def with_amenity_points(merged: DataFrame) -> DataFrame:
    return merged.select("room_id", "platform", amenity_points().alias("points"))


def score_recommendations(searched: DataFrame) -> DataFrame:
    """Price score (cheapest highest), amenity score and 3 x price + 2 x amenity.

    The scored rows feed two ranks, so they are checkpointed once to the
    session's checkpoint folder instead of being recomputed from the merge.
    """
    rows = checkpointed(searched.where(F.col("deposit").isNotNull() & F.col("rent").isNotNull())
                        .select("room_id", "platform", "title", "address",
                                monthly_cost().alias("monthly_cost"), price_key().alias("_price"),
                                amenity_points().alias("points")))
    ranked = rank_by(rows, "points", "amenity_score")
    ranked = rank_by(ranked, "_price", "price_score", descending=True)
    return ranked.withColumn("score", 3 * F.col("price_score") + 2 * F.col("amenity_score"))


SCORE_COLUMNS = ("room_id", "platform", "monthly_cost", "points", "price_score",
                 "amenity_score", "score")


def recommend(scored: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best rows by score, then room id and platform, numbered from 1."""
    order = [F.col("score").desc(), F.col("room_id").asc(), F.col("platform").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                      "room_id", "platform", "score", "monthly_cost", "points", "title", "address")


CRITERIA_COLUMNS = ("text", "area_min", "area_max", "deposit_max", "rent_max", "required", "exclude_floors")


def _addresses_with(texts: DataFrame, addresses: DataFrame) -> DataFrame:
    """(address, text) for every text that an address contains.

    Addresses are cut into pieces as long as the texts are, so that both meet
    by equality; ``texts`` has few different lengths.
    """
    lengths = sorted(r[0] for r in texts.select(F.char_length("text")).distinct().collect())
    address = F.col("address")

    def pieces(n: int):
        starts = F.sequence(F.lit(1), F.char_length(address) - n + 1)
        return F.when(F.char_length(address) >= n, F.transform(starts, lambda i: F.substr(address, i, F.lit(n)))
                      ).otherwise(F.array().cast("array<string>"))

    cut = F.array_distinct(F.concat(F.array().cast("array<string>"), *map(pieces, lengths)))
    return (addresses.select("address").where("address is not null").distinct()
            .select("address", F.explode(cut).alias("text")).join(texts, "text"))


def match_searches(merged: DataFrame, searches: DataFrame) -> DataFrame:
    """``merged`` rows that meet each search, as :func:`search_listings` decides it, with the search's ``search`` id.

    ``searches`` has ``search`` and a column for each field of :class:`Criteria`.
    """
    hits = _addresses_with(searches.select("text").distinct(), merged)
    rows = merged.join(hits, "address").join(searches, "text")
    meets = F.col("area").between(F.col("area_min"), F.col("area_max"))
    for price, end in (("deposit", DEPOSIT_SLIDER_END), ("rent", RENT_SLIDER_END)):
        limit = F.col(f"{price}_max")
        meets &= F.col(price).isNotNull() & ((limit >= end) | (F.col(price) <= limit))
    for kind in FACILITY_KINDS:
        meets &= ~F.array_contains("required", kind) | (F.col(f"{kind}_count") > 0)
    floor = F.col("floor")
    meets &= ~F.col("exclude_floors") | floor.isNull() | ~(floor.contains("옥탑") | floor.contains("반지"))
    return rows.where(meets)


def recommend_for_all(merged: DataFrame, saved: DataFrame, renter: str, k: int = 20) -> DataFrame:
    """The ``k`` best listings of every renter's saved search: renter, position, listing and scores.

    ``saved`` has one row per renter with a column for each field of
    :class:`Criteria`. Equal searches are computed once, and renters only
    meet finished lists. Ranks, scores and order are those that
    :func:`score_recommendations` and :func:`recommend` give for one search.
    """
    distinct = saved.select(*CRITERIA_COLUMNS).distinct()
    # Ids are drawn once and then stay the same, however often a task is repeated.
    searches = checkpointed(distinct.withColumn("search", F.monotonically_increasing_id()))
    found = checkpointed(match_searches(merged, searches).select(
        "search", "room_id", "platform", monthly_cost().alias("monthly_cost"), price_key().alias("price"),
        amenity_points().alias("points")))
    ranked = rank_within(rank_within(found, "search", "points", "amenity_score"),
                         "search", "price", "price_score", descending=True)
    scored = ranked.withColumn("score", 3 * F.col("price_score") + 2 * F.col("amenity_score"))
    order = Window.partitionBy("search").orderBy(F.col("score").desc(), "room_id", "platform", "price", "points")
    top = scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    listed = ("position", "room_id", "platform", "score", "monthly_cost", "points")
    lists = top.groupBy("search").agg(F.sort_array(F.collect_list(F.struct(*listed))).alias("best"))
    return (saved.select(renter, *CRITERIA_COLUMNS).join(searches, list(CRITERIA_COLUMNS)).join(lists, "search")
            .select(renter, F.explode("best").alias("b")).select(renter, "b.*"))
