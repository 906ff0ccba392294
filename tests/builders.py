"""Test data builders. All people, companies and products are fictional."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom.model import PAGES, Table
from starloom.runtime import create_small_df
from starloom.sources.store import Commit, TableStore


def day(number: float) -> datetime:
    return datetime(2024, 3, 1) + timedelta(days=number - 1)


def make_df(spark: SparkSession, table: Table, rows: Iterable[tuple] = ()) -> DataFrame:
    return create_small_df(spark, rows, table.schema)


def links(*ids) -> dict:
    return {"results": [{"id": None if id is None else str(id)} for id in ids]}


def record(id, associations=None, **properties) -> dict:
    str_props = {
        name: None if value is None else str(value)
        for name, value in properties.items()
    }
    association_fields = {"associations": associations} if associations else {}
    return {
        "id": None if id is None else str(id),
        "properties": str_props,
    } | association_fields


def contact(id, firstname="Ada", lastname="Reed", email=None) -> dict:
    return record(id, firstname=firstname, lastname=lastname, email=email)


def company(id, name="Example Ltd") -> dict:
    return record(id, name=name)


def deal(id, contact_id, company_id) -> dict:
    return record(id, {"contacts": links(contact_id), "companies": links(company_id)})


def product(id, name="bolt", description="steel", price=1.5) -> dict:
    return record(id, name=name, description=description, price=price)


def line_item(id, deal_id, product_id, quantity=1) -> dict:
    return record(
        id, {"deals": links(deal_id)}, hs_product_id=product_id, quantity=quantity
    )


def raw_page(
    entity: str, extract_day: int, body, page_no: int = 0, status=200
) -> tuple:
    return (entity, day(extract_day), page_no, status, body, day(extract_day))


def page(
    entity: str, extract_day: int, *records: dict, page_no: int = 0, status=200
) -> tuple:
    return raw_page(
        entity, extract_day, json.dumps({"results": records}), page_no, status
    )


def pages(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, PAGES, rows)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


class CrashingStore(TableStore):
    """A store that allows `commits` commits, then raises SimulatedCrash on the next attempt."""

    def __init__(self, store: TableStore, commits: int):
        super().__init__(store.spark, store.root)
        self._last_version = self.version + commits

    def _append_commit(self, commit: Commit) -> None:
        if self.version == self._last_version:
            raise SimulatedCrash
        super()._append_commit(commit)


def reopen_store(store: TableStore) -> TableStore:
    """Reopen the store from disk to simulate a process restart."""
    return TableStore(store.spark, store.root)
