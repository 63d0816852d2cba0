"""Estate-agent register jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.register import REGISTER_COLUMNS, project_register, read_register_archives, read_register_csv
from ..sources.sinks import VersionedTable
from ..sources.tables import Inputs

REGISTER_TABLE = "agent_register"


def refresh_agent_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the register table with its five used columns and reload the serving copy.

    Duplicates are kept: the register does not make (registration number,
    agent name) unique, and the dashboards count each copy.
    """
    rows = Inputs(spark, data_dir).agent_register.select(*REGISTER_COLUMNS)
    table = VersionedTable.named(spark, REGISTER_TABLE)
    table.replace(rows)
    current = table.read()
    serving = VersionedTable.named(spark, f"serving_{REGISTER_TABLE}")
    serving.replace(current)
    return current


def ingest_register_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every zipped register drop under ``folder`` and replace the register table."""
    rows = project_register(read_register_archives(spark, folder))
    table = VersionedTable.named(spark, REGISTER_TABLE)
    table.replace(rows)
    return table.read()


def ingest_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain register download at ``path`` and replace the register table."""
    table = VersionedTable.named(spark, REGISTER_TABLE)
    table.replace(read_register_csv(spark, path))
    return table.read()
