"""Streaming latest state of feed-A items from item fetches as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import feed_a
from ..sources.tables import RAW_SCHEMAS
from .upsert import read_latest, start_upsert_stream, use_rocksdb_state


def stream_latest_items(spark: SparkSession, landing: str, agent_profiles: DataFrame,
                        root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                        file_pattern: str | None = None,
                        available_now: bool = True):
    """Start the stream over fetch files landing in ``landing``; returns the query.

    The state store keeps, per item, the fetch with the latest ``updatedAt``,
    then ``fetched_at``, then ``fetch_id``, so a late or repeated fetch never
    replaces a newer one whatever the arrival order.
    """
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(RAW_SCHEMAS["room_payloads"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    fetches = reader.parquet(landing)
    updates = feed_a.newest_fetch_per_item(feed_a.parsed_fetches(fetches))
    agents = feed_a.latest_agents(agent_profiles)

    def finish(batch: DataFrame) -> DataFrame:
        return batch.join(agents, "agent_user_no", "left").select(*feed_a.FRESH_WITH_STATUS)

    return start_upsert_stream(updates, root, checkpoint, finish, available_now)


def latest_items(spark: SparkSession, root: str) -> DataFrame:
    return read_latest(spark, root, ["room_id"]).select(*feed_a.FRESH_WITH_STATUS)
