"""Keyed latest-state tables maintained by Structured Streaming.

A streaming aggregation keeps, per key, the winning record seen so far in
Spark's fault-tolerant state store, and emits in ``update`` mode only the
keys a micro-batch changed. Each micro-batch is appended by ``foreachBatch``
to the change log ``<root>/changes/batch_id=<n>``. A batch replayed after a
failure writes the same rows again under the same batch id, and the current
table, the newest change per key (:func:`read_latest`), is unchanged by such
copies, so nothing is counted twice. :func:`compact` writes the current table
out as a plain table version. Restarting from the checkpoint resumes after
the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..sources.sinks import VersionedTable, path_exists

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap, unless a provider is already chosen.

    Stores do not reserve disk space ahead of use, since each state partition has a store of its own.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")


def start_upsert_stream(updates: DataFrame, root: str, checkpoint: str,
                        finish: Callable[[DataFrame], DataFrame] | None = None,
                        available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Write an aggregated stream's updated keys to the change log under ``root``.

    ``finish`` shapes each micro-batch (for example a join with a static
    look-up table) before it is written.
    """
    changes = f"{root.rstrip('/')}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        (out.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(changes))

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_latest(spark: SparkSession, root: str, keys: Sequence[str],
                schema: StructType | None = None) -> DataFrame:
    """Current table: per key, the row of the newest micro-batch that changed it.

    Pass the rows' ``schema`` where the log may still be without any row.
    """
    changes = f"{root.rstrip('/')}/changes"
    if not path_exists(spark, changes):
        raise FileNotFoundError(f"no change log under {root}")
    reader = spark.read.schema(schema.add("batch_id", "long")) if schema else spark.read
    log = reader.parquet(changes)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max(F.struct("batch_id", *values)).alias("_s")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_s.{c}").alias(c) for c in values])


def compact(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Write the current state as a new table version under ``<root>/current``."""
    table = VersionedTable(spark, f"{root.rstrip('/')}/current")
    table.replace(read_latest(spark, root, keys))
    return table.read()
