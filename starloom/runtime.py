"""Spark runtime helpers for shared scratch space, checkpointing and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources.files import Folder

Name = TypeVar("Name")
Result = TypeVar("Result")


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="starloom-", ignore_cleanup_errors=True)


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in `spark.checkpoint.dir`.

    A session on a single machine that names none gets a temporary folder for as long as the
    process lives. On a cluster that would lose data, so there the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_scratch().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared scratch space."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `rows` as Parquet in shared scratch space.

    Unlike `checkpoint`, this allows column and partition pruning and gives the optimizer accurate
    size statistics for join planning.
    """
    return _materialize(rows, scratch_folder(rows.sparkSession, "table"), partition_by)


@contextmanager
def temporary_table(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize `rows` like `scratch_table`, and delete the files when the context exits."""
    spark = rows.sparkSession
    with Folder(spark, shared_root(spark)).temporary_child() as folder:
        yield _materialize(rows, folder, partition_by)


def _materialize(
    rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(rows.columns)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lost partitions are recomputed from their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_in_background(
    spark: SparkSession, action: Callable[[], Result]
) -> Future[Result]:
    """Start an action in a thread that inherits the caller's job group and scheduler pool."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent actions concurrently so that small ones do not leave the cluster idle.

    If an action fails, its error is raised after the others have finished.
    """
    futures = {
        name: run_in_background(spark, action) for name, action in actions.items()
    }
    wait(futures.values())
    return {name: future.result() for name, future in futures.items()}


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of parameters or log entries, without time zone conversion."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is the parallelism the session is sized for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
