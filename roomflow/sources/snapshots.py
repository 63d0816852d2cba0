"""Dated feed-B snapshots: reading one day and writing a day's partition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sinks import KeyedAppendTable, VersionedTable


def latest_snapshot_date(snapshots: DataFrame) -> dt.date:
    """Newest snapshot date present; on a date-partitioned table only metadata is read."""
    latest = snapshots.agg(F.max("snapshot_date")).first()[0]
    if latest is None:
        raise ValueError("the snapshot table is empty")
    return latest


def previous_snapshot_date(snapshots: DataFrame, day: dt.date) -> dt.date:
    """The latest snapshot date before ``day``."""
    prev = snapshots.where(F.col("snapshot_date") < F.lit(day)).agg(F.max("snapshot_date")).first()[0]
    if prev is None:
        raise ValueError(f"no snapshot before {day}")
    return prev


def read_snapshot(snapshots: DataFrame, day: dt.date | str | None = None,
                  check: bool = True) -> DataFrame:
    """Rows of one snapshot date, by default the latest; a missing date is an error.

    The date becomes a literal filter, so Parquet statistics or the partition
    layout skip every other day.
    """
    latest = day is None
    if latest:
        day = latest_snapshot_date(snapshots)
    elif isinstance(day, str):
        day = dt.date.fromisoformat(day)
    rows = snapshots.where(F.col("snapshot_date") == F.lit(day))
    # The latest date is read from the rows themselves, so only a requested date needs a check.
    if check and not latest and rows.limit(1).count() == 0:
        raise ValueError(f"no snapshot for {day}")
    return rows


def write_snapshot(df: DataFrame, root: str, latest: VersionedTable | None = None,
                   day: dt.date | None = None) -> None:
    """Write the day's rows as a new version of their ``snapshot_date`` under ``root``.

    Each day keeps its own versioned folder, so a rerun replaces that day
    only. ``latest``, when given, receives a copy of the newest day as a new
    version, unless a later day is stored already: the latest snapshot without a date filter. ``day``, when
    the rows hold that one date, saves the job that finds their dates.
    """
    table = KeyedAppendTable(df.sparkSession, root, "snapshot_date")
    table.append(df, key_value=day)
    if latest is not None:
        days = [day] if day is not None else [
            r[0] for r in df.select("snapshot_date").distinct().collect()]
        newest = max(days)
        stored = table.read().agg(F.max("snapshot_date")).first()[0]
        if newest < stored:
            return
        reread = table.read().where(F.col("snapshot_date") == F.lit(newest))
        latest.replace(reread.select(*df.columns))


def read_written_snapshots(spark, root: str) -> DataFrame:
    """Every day written by :func:`write_snapshot` under ``root``, newest version of each."""
    return KeyedAppendTable(spark, root, "snapshot_date").read()
