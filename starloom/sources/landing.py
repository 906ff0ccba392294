"""Landing folders for raw responses, partitioned by entity and extract for partition pruning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession

from starloom.model import PAGE_KEY, PAGES, Table
from starloom.sources.files import Folder

logger = logging.getLogger(__name__)

LANDING_FOLDERS = ("entity", "snapshot_ts")


def land_pages(pages: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Append pages to a landing folder as Parquet or JSON Lines, keeping existing files."""
    pages.write.mode("append").partitionBy(*LANDING_FOLDERS).format(file_format).save(
        folder
    )


def read_landed_pages(
    spark: SparkSession, folder: str, file_format: str = "parquet", table: Table = PAGES
) -> DataFrame:
    """Read a landing folder. Corrupt files fail the job instead of producing empty pages."""
    reader = (
        spark.read.schema(table.schema).format(file_format).option("mode", "FAILFAST")
    )
    return reader.load(folder).select(table.columns)


def filter_pending_requests(requests: DataFrame, folder: str) -> DataFrame:
    """Return the requests whose pages are not yet in the landing folder."""
    spark = requests.sparkSession
    if not Folder(spark, folder).names():
        return requests
    return requests.join(read_landed_pages(spark, folder), PAGE_KEY, "left_anti")


def log_page_counts(pages: DataFrame, message: str) -> list[Row]:
    """Log and return page counts by entity and status."""
    counts = pages.groupBy("entity", "status").count().collect()
    for entity, status, count in counts:
        logger.warning("%s: %d of %s with status %s", message, count, entity, status)
    return counts
