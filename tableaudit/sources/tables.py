"""Reading and appending the named Parquet tables of a warehouse folder.

A :class:`Warehouse` is a folder of tables named ``<name>.parquet`` (as a
file or a folder of part files). Appends go to a second folder, the write
area, as ``<name>/`` part files; reading a table returns the original rows
together with every appended part, so a job that appends a run row sees it
in the next read. The original folder is never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark reads it from."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class Warehouse:
    """Named tables under ``base_dir`` plus appended parts under ``write_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, write_dir: str | None = None):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.write_dir = write_dir.rstrip("/") if write_dir else None
        self._exists: dict[str, bool] = {}
        self._schemas: dict[str, StructType] = {}

    def base_path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def write_path(self, name: str) -> str:
        if not self.write_dir:
            raise RuntimeError("this warehouse has no write folder")
        return f"{self.write_dir}/{name}"

    def _paths(self, name: str) -> list[str]:
        paths = []
        if self._has(self.base_path(name)):
            paths.append(self.base_path(name))
        if self.write_dir and self._has(self.write_path(name)):
            paths.append(self.write_path(name))
        return paths

    def _has(self, path: str) -> bool:
        if path not in self._exists or not self._exists[path]:
            self._exists[path] = path_exists(self.spark, path)
        return self._exists[path]

    def exists(self, name: str | None) -> bool:
        """Whether a table of that name exists (names are case-sensitive)."""
        return bool(name) and bool(self._paths(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """All rows of a table: the original ones and every appended part."""
        paths = self._paths(name)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no table named {name}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is None and len(paths) > 1:
            schema = reader.parquet(paths[0]).schema
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def schema(self, name: str) -> StructType:
        return self.read(name).schema

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, keeping the table's column order and types."""
        if name not in self._schemas and self.exists(name):
            self._schemas[name] = self.read(name).schema
        if name in self._schemas:
            target = self._schemas[name]
            df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in target.fields])
        df.write.mode("append").parquet(self.write_path(name))
        self._exists[self.write_path(name)] = True
        self._schemas.setdefault(name, df.schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named table of a warehouse folder."""
    return Warehouse(spark, data_dir).read(name)


def append_results(df: DataFrame, path: str, mode: str = "append",
                   partition_by: list[str] | None = None) -> None:
    """Write a result table (metrics, runs, outcomes or bad rows) as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def scan_history(spark: SparkSession, path: str, schema: StructType,
                 dataset: str | None = None, start=None, end=None,
                 time_column: str = "run_ts") -> DataFrame:
    """Rows of a stored history folder, optionally of one dataset and time window.

    A missing folder is an empty history with the given schema, not an error.
    The filters are plain predicates, so Parquet pushdown and partition
    pruning (for a history partitioned by dataset_name) apply.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    if dataset is not None:
        df = df.where(F.col("dataset_name") == F.lit(dataset))
    if start is not None:
        df = df.where(F.col(time_column) >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col(time_column) < F.lit(end).cast("timestamp"))
    return df


# Rows of one CSV file. Fields may hold line breaks, so a file is read by a single task.
CSV_FILE_ROWS = 250_000


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table as a CSV folder, each of its files with a header line.

    NULL is an empty field and an empty string is a quoted empty field, so
    both survive a read-back; timestamps are ISO-8601 in UTC with
    microseconds; fields holding commas, quotes or line breaks are quoted.
    """
    (df.write.mode("overwrite")
     .option("header", True)
     .option("maxRecordsPerFile", CSV_FILE_ROWS)
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("escape", '"')
     .option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`export_csv` back with its schema.

    The parser hands an unquoted empty field over as ``nullValue`` and a
    quoted one as ``emptyValue``; a marker no text contains keeps NULL and
    the empty string apart.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("escape", '"')
            .option("multiLine", True)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))
