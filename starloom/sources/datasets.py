"""A dataset is a folder with one Parquet file or folder per table, named `<table>.parquet`.

If the folder also contains the daily loads' table stores, their committed tables take precedence.
"""

from __future__ import annotations

from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from starloom.model import PAGES, Table
from starloom.sources.files import Folder
from starloom.sources.store import locate_table, read_folders

# Spark skips files older than this, relative to the newest file seen. The default is one week.
MAX_FILE_AGE = "365000d"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return read_folders(spark, table, locate_table(spark, data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_pages(spark: SparkSession, data_dir: str, table: Table = PAGES) -> DataFrame:
    """Read the API pages, repartitioning if needed for parallel decoding."""
    return repartition_small_scan(read_table(spark, data_dir, table))


def fingerprint_table(df: DataFrame) -> str:
    """Return a hash that changes whenever the table is rewritten, even with identical rows."""
    hash_inputs = sorted(df.inputFiles())
    if hash_inputs:
        folder, _, name = unquote(hash_inputs[0]).rpartition("/")
        hash_inputs.append(Folder(df.sparkSession, folder).modified(name))
    return sha256(repr(hash_inputs).encode()).hexdigest()[:16]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Larger scans are not shuffled.

    Spark splits files by size, which underestimates expensive per-row work such as JSON decoding.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files as they arrive, oldest first, regardless of file age."""
    reader = spark.readStream.schema(table.schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    name = f"{table.name}.parquet"
    if Folder(spark, data_dir).has_file(name):
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        name = f"{{{name}}}"
    return reader.parquet(f"{data_dir}/{name}")
