"""API extraction: executors fetch response pages for a DataFrame of requests."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.model import ENTITIES, FETCHED_PAGES, PAGE_KEY, Entity
from starloom.operators.pages import deduplicate_pages
from starloom.operators.records import case_by_entity, filter_by_entities
from starloom.runtime import create_small_df
from starloom.sources import connections
from starloom.sources.connections import (
    Connection,
    iter_pages,
    request_headers,
    token_from_environment,
)

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(connections)

PAGES_PER_BATCH = 256


def build_initial_requests(
    spark: SparkSession, snapshot_ts: datetime, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Build each entity's first-page request, one per partition. Use with `follow_paging`."""
    requests = create_small_df(
        spark,
        [(entity.name, snapshot_ts, 0, None) for entity in entities],
        "entity string, snapshot_ts timestamp_ntz, page_no bigint, after string",
    )
    return requests.repartitionByRange(len(entities), "entity")


def build_replay_requests(
    pages: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Build one request per recorded page, including the response for `replay_recording`."""
    return deduplicate_pages(filter_by_entities(pages, entities)).selectExpr(
        *PAGE_KEY,
        "string(page_no) AS after",
        "status AS recorded_status",
        "body AS recorded_body",
    )


def fetch_pages(
    requests: DataFrame,
    connection: Connection,
    token_provider: Callable[[], str] = token_from_environment,
    follow_paging: bool = False,
) -> DataFrame:
    """Send each request (entity, snapshot_ts, page_no, after) and return the responses as pages.

    Failed requests also produce a page, so downstream loads can reject the extract. With
    `follow_paging`, each task follows the pagination cursors. Every action on the result calls the
    API again, so write it to a landing folder before any other use.
    """
    schema = StructType.fromDDL(FETCHED_PAGES.schema)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        headers = request_headers(token_provider())
        pages = (
            row | page | {"landed_at": datetime.now(UTC).replace(tzinfo=None)}
            for batch in batches
            for row in batch.to_pylist()
            for page in iter_pages(row, connection, headers, follow_paging)
        )
        for page_batch in batched(pages, PAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(page_batch), arrow_schema)

    path_expr = case_by_entity(ENTITIES, lambda entity: f"'{entity.endpoint}'")
    return requests.selectExpr("*", f"{path_expr} AS path").mapInArrow(
        fetch_partition, schema
    )
