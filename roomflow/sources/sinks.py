"""Table sinks: versioned replacement, keyed appends, CSV export and serving loads.

Parquet folders cannot be updated in place, and overwriting a folder that a
plan is still reading deletes its input first. So every write goes to a new
folder and nothing already written is deleted:

- a replaced table is written as a new version folder ``<root>/v=<n>`` and
  becomes current once Spark's job commit has written its ``_SUCCESS`` marker;
  readers always open the newest committed version and never see a partial
  table;
- a keyed table (label events per run date, accuracy per training date,
  snapshots per day) keeps one such versioned folder per key value,
  ``<root>/<key>=<value>/v=<n>``, so a rerun for a key replaces only that
  key's rows and readers take the newest version of every key.

Old versions are kept; retention is left to the storage's own policy.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import warehouse_dir

_VERSION = re.compile(r"^v=(\d+)$")

# Marker of a NULL field in CSV exports, distinct from the empty text ''.
CSV_NULL = "\\N"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _versions(spark: SparkSession, root: str, committed: bool = True,
              marker: str = "_SUCCESS") -> list[int]:
    """Version numbers under ``root``; only those holding ``marker`` (committed), by default."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        m = _VERSION.match(status.getPath().getName())
        if not (m and status.isDirectory()):
            continue
        if committed and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
            continue
        found.append(int(m.group(1)))
    return sorted(found)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def mark_committed(spark: SparkSession, folder: str, marker: str = "_COMMITTED") -> None:
    """Create an empty marker file in ``folder`` once everything in it is written."""
    fs, hpath, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(hpath, marker), False).close()


def table_root(spark: SparkSession, name: str) -> str:
    """Folder of the named table inside the session's warehouse."""
    return f"{warehouse_dir(spark)}/tables/{name}"


class VersionedTable:
    """A table replaced in one step by writing a new version folder."""

    def __init__(self, spark: SparkSession, root: str, marker: str = "_SUCCESS"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.marker = marker

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "VersionedTable":
        return cls(spark, table_root(spark, name))

    def current_path(self) -> str | None:
        versions = _versions(self.spark, self.root, marker=self.marker)
        return f"{self.root}/v={versions[-1]:08d}" if versions else None

    def exists(self) -> bool:
        return self.current_path() is not None

    def next_path(self) -> str:
        """Folder of the next version; numbered past every folder, committed or not,
        so a failed attempt is never reused."""
        versions = _versions(self.spark, self.root, committed=False)
        return f"{self.root}/v={(versions[-1] + 1 if versions else 1):08d}"

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version; it becomes current when the job commits."""
        path = self.next_path()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no committed version of table {self.root}")
        return self.spark.read.parquet(path)


def _key_text(value) -> str:
    return value.isoformat() if hasattr(value, "isoformat") else str(value)


class KeyedAppendTable:
    """Rows grouped by a run key; appending a key again replaces that key's rows.

    Each key value has its own versioned folder, so a rerun writes a newer
    version of its key and leaves every other key (and every older file) as
    it was. An append holds the rows of one run, so it has few key values.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    @classmethod
    def named(cls, spark: SparkSession, name: str, key: str) -> "KeyedAppendTable":
        return cls(spark, table_root(spark, name), key)

    def _key_table(self, value) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{self.key}={_key_text(value)}")

    def append(self, df: DataFrame, key_value=None) -> None:
        """Write ``df``'s rows as the newest version of each key value they hold.

        Pass ``key_value`` when the rows hold one known value, which saves the
        job that finds the distinct values.
        """
        values = ([key_value] if key_value is not None
                  else [r[0] for r in df.select(self.key).distinct().collect()])
        if None in values:
            raise ValueError(f"rows without a {self.key} cannot be stored by it")
        for value in values:
            self._key_table(value).replace(df.where(F.col(self.key) == F.lit(value)).drop(self.key))

    def current_paths(self) -> list[str]:
        fs, hroot, _ = _fs(self.spark, self.root)
        if not fs.exists(hroot):
            return []
        paths = []
        prefix = f"{self.key}="
        for status in fs.listStatus(hroot):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                current = VersionedTable(self.spark, f"{self.root}/{name}").current_path()
                if current:
                    paths.append(current)
        return sorted(paths)

    def read(self) -> DataFrame:
        """The newest version of every key, with the key as a column."""
        paths = self.current_paths()
        if not paths:
            raise FileNotFoundError(f"no committed rows in table {self.root}")
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("v")

    def exists(self) -> bool:
        return bool(self.current_paths())


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    return df.select(*[change(F.col(f"`{c}`")).alias(c) if t == "string" else F.col(f"`{c}`") for c, t in df.dtypes])


def _on_one_line(text: Column) -> Column:
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _with_line_breaks(text: Column) -> Column:
    """The text that :func:`_on_one_line` wrote; between doubled backslashes, a single one starts a line break."""
    def breaks(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    whole = F.array_join(F.transform(F.split(text, r"\\\\", -1), breaks), "\\")
    return F.when(text.contains("\\"), whole).otherwise(text)


def export_csv(df: DataFrame, root: str, single_file: bool = False) -> str:
    """CSV export with a header that reads back exactly (see :func:`read_csv_export`).

    Each export is a new version folder under ``root`` and replaces the
    previous one for readers. Quotes are doubled, NULL is written as ``\\N`` and
    '' as a quoted empty field. A text's backslashes are doubled, so that no text
    looks like NULL, and its line breaks are written as ``\\n`` and ``\\r``: with
    one line per row, many tasks can read one large file.
    ``single_file`` writes one file, which funnels the whole export through
    one task; use it only where a consumer needs one file.
    Returns the folder written.
    """
    path = VersionedTable(df.sparkSession, root).next_path()
    out = _texts(df, _on_one_line)
    out = out.coalesce(1) if single_file else out
    (out.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("emptyValue", '""').option("nullValue", CSV_NULL)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def read_csv_export(spark: SparkSession, root: str, schema) -> DataFrame:
    """Read back the current export under ``root`` with its declared schema."""
    path = VersionedTable(spark, root).current_path()
    if path is None:
        raise FileNotFoundError(f"no committed export under {root}")
    rows = (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("lineSep", "\n").option("emptyValue", "").option("nullValue", CSV_NULL)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").csv(path))
    return _texts(rows, _with_line_breaks)


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the smallest by the remaining columns in order.

    A grouped minimum, so the choice is repeatable and map-side combining
    shrinks a much-repeated key before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    best = F.min(F.struct(*rest)).alias("_row")
    return df.groupBy(*keys).agg(best).select(
        *[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def publish_serving(df: DataFrame, key: str | list[str], target: str,
                    jdbc_properties: dict | None = None) -> DataFrame:
    """Full reload of a serving table: truncate, then load one row per key (see
    :func:`one_row_per_key`).

    ``target`` is either a JDBC URL (with ``jdbc_properties`` holding ``dbtable``
    and credentials) or a warehouse table root, replaced as a new version.
    Returns the rows that were loaded.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = one_row_per_key(df, keys)
    if target.startswith("jdbc:"):
        props = dict(jdbc_properties or {})
        table = props.pop("dbtable")
        (rows.write.mode("overwrite").option("truncate", True)
         .jdbc(target, table, properties=props))
        return rows
    table = VersionedTable(df.sparkSession, target)
    table.replace(rows)
    return table.read()


def scan_table(spark: SparkSession, source: str, columns: list[str] | None = None,
               jdbc_properties: dict | None = None, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Read a warehouse table (its current version) or a database table.

    ``source`` is a warehouse table root or a JDBC URL; for JDBC,
    ``jdbc_properties`` holds ``dbtable`` and credentials, and a numeric
    ``partition_column`` with bounds splits the read over ``num_partitions``
    parallel queries instead of one.
    """
    if source.startswith("jdbc:"):
        props = dict(jdbc_properties or {})
        table = props.pop("dbtable")
        if partition_column:
            df = spark.read.jdbc(source, table, column=partition_column, lowerBound=lower_bound,
                                 upperBound=upper_bound, numPartitions=num_partitions,
                                 properties=props)
        else:
            df = spark.read.jdbc(source, table, properties=props)
    else:
        df = VersionedTable(spark, source).read()
    return df.select(*columns) if columns else df
