"""Feed A: landed map-cell sweeps, item fetches and agent look-ups as listing rows.

A payload is parsed once, with the item object read as a map of raw JSON
texts: that keeps key presence (``jibunAddress`` may be absent, or present
and NULL) and leaves the small nested objects to be parsed on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import (ACCEPTED_ROOM_TYPES, FEED_A_IMAGE_SUFFIX, FEED_A_LINK_PREFIX,
                        FRESH_COLUMNS, PLATFORM_FEED_A, SERVICE_TYPE_PATH)
from ..functions.text import lookup

PAYLOAD_SCHEMA = "struct<item: map<string, string>, agent: struct<agentUserNo: bigint>>"

FRESH_WITH_STATUS = FRESH_COLUMNS + ("item_status",)


def collect_live_ids(cell_sweeps: DataFrame) -> DataFrame:
    """Distinct item ids of a sweep, as text ids in ``room_id``."""
    return (cell_sweeps.select(F.explode("item_ids").alias("id"))
            .where(F.col("id").isNotNull())
            .select(F.col("id").cast("string").alias("room_id")).distinct())


def _item(field: str) -> Column:
    return F.col("_j.item").getItem(field)


def parsed_fetches(room_payloads: DataFrame) -> DataFrame:
    """Every fetch with its parsed payload (``_j``) and item id (NULL when unusable).

    Spark's parser ignores what follows the first object, so the payload is
    read as the one element of a list, which makes such text invalid. The
    parsed list is exploded as a list of one: Spark would otherwise copy the
    parse into every later filter and field read, and do it again for each.
    """
    parsed = F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")), f"array<{PAYLOAD_SCHEMA}>")
    only = F.transform(F.array(parsed), lambda objects: F.when(F.size(objects) == 1, objects[0]))
    return (room_payloads.select("*", F.explode_outer(only).alias("_j"))
            .withColumn("_item_id", _item("itemId").try_cast("bigint")))


def reject_reasons(room_payloads: DataFrame) -> DataFrame:
    """Fetches that cannot yield a listing, with the first failed test as ``reason``."""
    p = parsed_fetches(room_payloads)
    reason = (F.when(F.col("http_status") != 200, F.lit("http"))
              .when(F.col("payload").isNull() | ~F.col("payload").rlike(r"\S"), F.lit("empty"))
              .when(F.col("_item_id").isNull(), F.lit("malformed"))
              .when(F.col("_item_id") != F.col("item_id"), F.lit("mismatch")))
    return (p.select("fetch_id", "item_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def latest_agents(agent_profiles: DataFrame) -> DataFrame:
    """One look-up per agent user number: the latest fetched."""
    best = F.max(F.struct("fetched_at", "agent_regid", "agent_name", "user_name")).alias("b")
    return (agent_profiles.where(F.col("user_no").isNotNull()).groupBy("user_no").agg(best)
            .select(F.col("user_no").alias("agent_user_no"),
                    F.col("b.agent_regid").alias("registration_number"),
                    F.col("b.agent_name").alias("agency_name"),
                    F.col("b.user_name").alias("agent_name")))


# Nested item objects and the typed fields read from each (one parse per object).
NESTED_OBJECTS = {
    "floor": "struct<floor: string>",
    "area": "struct<`전용면적M2`: double>",
    "price": "struct<deposit: bigint, rent: bigint>",
    "manageCost": "struct<amount: double>",
    "location": "struct<lat: double, lng: double>",
    "addressOrigin": "struct<localText: string>",
}


def fetch_rows(usable: DataFrame) -> DataFrame:
    """Listing fields of usable fetches (before choosing one fetch per item).

    Each nested object is parsed once into a struct column; the listing
    fields are then plain field reads.
    """
    objects = usable.select(
        "fetch_id", "fetched_at", "_item_id", "_j",
        *[F.from_json(_item(name), ddl).alias(f"_o_{name}") for name, ddl in NESTED_OBJECTS.items()])
    room_id = F.col("_item_id").cast("string")
    has_jibun = F.map_contains_key(F.col("_j.item"), "jibunAddress")
    address = F.when(has_jibun, _item("jibunAddress")).otherwise(F.col("_o_addressOrigin.localText"))
    service_type = _item("serviceType")
    path = lookup(service_type, SERVICE_TYPE_PATH)
    return objects.select(
        "fetch_id", "fetched_at",
        room_id.alias("room_id"),
        F.lit(PLATFORM_FEED_A).alias("platform"),
        service_type.alias("service_type"),
        _item("title").alias("title"),
        F.col("_o_floor.floor").alias("floor"),
        F.col("_o_area").getField("전용면적M2").alias("area"),
        F.col("_o_price.deposit").alias("deposit"),
        F.col("_o_price.rent").alias("rent"),
        F.col("_o_manageCost.amount").alias("maintenance_fee"),
        address.alias("address"),
        F.col("_o_location.lat").alias("latitude"),
        F.col("_o_location.lng").alias("longitude"),
        _item("roomDirection").alias("direction"),
        F.col("_j.agent.agentUserNo").alias("agent_user_no"),
        F.concat(F.lit(FEED_A_LINK_PREFIX), path, F.lit("/"), room_id).alias("property_link"),
        F.concat(_item("imageThumbnail"), F.lit(FEED_A_IMAGE_SUFFIX)).alias("image_link"),
        _item("roomType").alias("room_type"),
        _item("description").alias("description"),
        _item("updatedAt").try_cast("timestamp_ntz").alias("update_at"),
        _item("status").alias("item_status"),
    )


def parse_feed_a_payloads(room_payloads: DataFrame, agent_profiles: DataFrame) -> DataFrame:
    """One fresh listing row per item: its newest usable fetch, agent fields attached.

    Usable = HTTP 200 with valid JSON holding ``item.itemId``. The fetch kept per
    item has the latest ``updatedAt``, then ``fetched_at``, then ``fetch_id``,
    chosen by a grouped maximum so that map-side combining keeps a much-fetched
    item from landing whole on one task. :func:`skipped_fetch_counts` counts
    the fetches left out.
    """
    return attach_agents(newest_fetch_per_item(parsed_fetches(room_payloads)), agent_profiles)


def skipped_fetch_counts(room_payloads: DataFrame) -> DataFrame:
    """One row: fetches seen and those skipped as not 200, empty or malformed."""
    p = parsed_fetches(room_payloads)
    blank = F.col("payload").isNull() | ~F.col("payload").rlike(r"\S")
    ok = F.col("http_status") == 200
    return p.agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~ok).alias("skipped_http"),
        F.count_if(ok & blank).alias("skipped_empty"),
        F.count_if(ok & ~blank & F.col("_item_id").isNull()).alias("skipped_malformed"))


def newest_fetch_per_item(parsed: DataFrame) -> DataFrame:
    """Usable fetches reduced to the newest per item (works on batch and streaming input)."""
    usable = parsed.where((F.col("http_status") == 200) & F.col("_item_id").isNotNull())
    rows = fetch_rows(usable)
    payload_cols = [c for c in rows.columns if c not in ("room_id", "fetch_id", "fetched_at")]
    return (rows.groupBy("room_id")
            .agg(F.max(F.struct(F.col("update_at").alias("_u"), F.col("fetched_at").alias("_f"),
                                F.col("fetch_id").alias("_i"), *payload_cols)).alias("b"))
            .select("room_id", *[F.col(f"b.{c}").alias(c) for c in payload_cols]))


def attach_agents(newest: DataFrame, agent_profiles: DataFrame) -> DataFrame:
    """Newest item rows plus the agent fields of their latest look-up."""
    with_agent = newest.join(latest_agents(agent_profiles), "agent_user_no", "left")
    return with_agent.select(*FRESH_WITH_STATUS)


def filter_open_rooms(fresh: DataFrame, room_types=ACCEPTED_ROOM_TYPES) -> DataFrame:
    """Open items of an accepted room type (exact text), without ``item_status``."""
    kept = fresh.where((F.col("item_status") == "open") & F.col("room_type").isin(*room_types))
    return kept.select(*FRESH_COLUMNS)
