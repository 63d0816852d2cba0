"""Spark session set-up and the shared storage folder of a run.

Jobs that materialise tables, models, checkpoints or streaming state write
under one shared folder. It is taken from the session: the setting
``roomflow.warehouse.dir`` if present, otherwise a ``roomflow`` folder under
the cluster's ``spark.checkpoint.dir``. A local session without either gets a
fresh folder of its own, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_KEY = "roomflow.warehouse.dir"

# Settings a job of this library expects: adaptive execution coalesces small
# shuffle partitions to about 128 MB each (by size, not to keep every core
# busy with tiny tasks) and splits skewed join partitions at run time. Set
# spark.sql.shuffle.partitions high enough for the largest shuffle (at 100 TB
# of input, tens of thousands); AQE shrinks it where the data is smaller.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "roomflow",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the base checkpoint folder of the session, setting one only where none is set.

    On a cluster the folder must be configured (``spark.checkpoint.dir``), since
    a machine-local folder would not be seen by the executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-application sub-folder; its parent is the base.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="roomflow-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for the tables, models and stream state this library writes."""
    configured = spark.conf.get(WAREHOUSE_KEY, None)
    if configured:
        return configured.rstrip("/")
    path = f"{ensure_checkpoint_dir(spark)}/roomflow"
    spark.conf.set(WAREHOUSE_KEY, path)
    return path


_SHIPPED_KEY = "roomflow.python.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Jobs that run Python inside tasks (``mapInPandas``) send functions of this
    package to the workers by reference, so the package itself is added to
    the session's Python files, as ``--py-files`` would.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="roomflow-pkg-"), "roomflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")


def checkpointed(df):
    """``df`` materialised by a reliable checkpoint in the session's checkpoint folder.

    Cuts the lineage of a result that later steps read more than once; it
    survives the loss of executors, unlike a local checkpoint or a cache.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def on_all_cores(df):
    """``df`` in one even part per core, for small rows that take much work.

    Adaptive execution gathers partitions by their size, which would leave such
    rows to very few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def meet_in_cells(left, right, keys: list[str], match, schema: str):
    """``match(left rows, right rows)``, two Arrow tables, for every group of equal ``keys``; rows of ``schema``.

    The number of partitions is fixed: small rows can mean much work, so they
    must not be gathered into few tasks by their size.
    """
    spark = left.sparkSession
    ship_package(spark)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    sides = [side.repartition(n, *keys).groupBy(*keys) for side in (left, right)]
    return sides[0].cogroup(sides[1]).applyInArrow(match, schema)
