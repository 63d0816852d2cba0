"""Typed scans of the raw input tables.

Each raw table is one Parquet dataset ``<data_dir>/<name>.parquet``. Scans
declare their schema, so a file with an unexpected layout fails at read time
rather than deep inside a job, and Catalyst prunes columns and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..settings import FACILITY_KINDS

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _fields(*pairs) -> list[T.StructField]:
    return [T.StructField(n, t, True) for n, t in pairs]


_FACILITY_FIELDS = [
    p for k in FACILITY_KINDS for p in ((f"{k}_count", _L), (f"nearest_{k}_distance", _L))
]

LISTING_SCHEMA = T.StructType(_fields(
    ("room_id", _S), ("platform", _S), ("service_type", _S), ("title", _S), ("floor", _S),
    ("area", _D), ("deposit", _L), ("rent", _L), ("maintenance_fee", _D), ("address", _S),
    ("latitude", _D), ("longitude", _D), ("direction", _S), ("registration_number", _S),
    ("agency_name", _S), ("agent_name", _S), *_FACILITY_FIELDS,
    ("property_link", _S), ("image_link", _S),
))

FEED_A_SCHEMA = T.StructType(LISTING_SCHEMA.fields + _fields(
    ("room_type", _S), ("description", _S), ("update_at", _TS)))

SNAPSHOT_SCHEMA = T.StructType(_fields(("snapshot_date", T.DateType())) + LISTING_SCHEMA.fields)

SERVING_SCHEMA = T.StructType(LISTING_SCHEMA.fields + _fields(("status", T.ShortType())))

LABEL_SCHEMA = T.StructType(_fields(
    ("room_id", _S), ("floor", _S), ("area", _D), ("deposit", _L), ("rent", _L),
    ("maintenance_fee", _D), ("address", _S), ("direction", _S),
    *[(f"{k}_count", _L) for k in FACILITY_KINDS], ("status", T.ShortType()),
))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "stored_rooms": FEED_A_SCHEMA,
    "cell_sweeps": T.StructType(_fields(
        ("sweep_id", _L), ("swept_at", _TS), ("geohash", _S), ("page", _I),
        ("item_ids", T.ArrayType(_L)))),
    "room_payloads": T.StructType(_fields(
        ("fetch_id", _L), ("fetched_at", _TS), ("item_id", _L), ("http_status", _I),
        ("payload", _S))),
    "agent_profiles": T.StructType(_fields(
        ("user_no", _L), ("user_name", _S), ("agent_name", _S), ("agent_regid", _S),
        ("fetched_at", _TS))),
    "feed_b_snapshots": SNAPSHOT_SCHEMA,
    "feed_b_pages": T.StructType(_fields(
        ("snapshot_date", T.DateType()), ("page", _L), ("fetched_at", _TS), ("body", _S))),
    "feed_b_details": T.StructType(_fields(
        ("room_id", _S), ("fetched_at", _TS), ("address", _S),
        ("agent", T.StructType(_fields(("name", _S), ("facename", _S), ("reg_id", _S)))),
        ("room", T.StructType(_fields(("direction_str", _S)))))),
    "sold_status": LABEL_SCHEMA,
    "agent_register": T.StructType(_fields(
        ("registration_number", _S), ("agent_name", _S), ("agent_code", _I),
        ("position_code", _I), ("certificate_number", _S), ("office_name", _S),
        ("status_text", _S))),
    "places": T.StructType(_fields(
        ("poi_id", _L), ("kind", _S), ("place_name", _S), ("latitude", _D),
        ("longitude", _D))),
}

# Sweeps and fetches of the days after the first, told apart by their run date.
for _later, _first in (("later_sweeps", "cell_sweeps"), ("later_payloads", "room_payloads")):
    RAW_SCHEMAS[_later] = T.StructType(RAW_SCHEMAS[_first].fields + _fields(("run_date", T.DateType())))


def conform_types(df: DataFrame, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Columns of ``schema`` in its order and types; absent columns become NULL.

    Lenient (default) casts turn unparseable values into NULL, as a feed whose
    text fields may be malformed needs; ``strict`` casts fail the job instead.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            cols.append((c.cast(field.dataType) if strict else c.try_cast(field.dataType))
                        .alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landing(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to stream from and a file-name filter for table ``name``.

    A table stored as a folder of files is streamed as that folder; a table
    stored as one file is streamed from its folder, filtered to its name.
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, None
    return data_dir, f"{name}*.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan raw table ``name`` under ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


class Inputs:
    """Lazy access to the raw tables of one data folder: ``Inputs(spark, d).stored_rooms``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
