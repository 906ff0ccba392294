"""Group companies and contacts that are transitively linked by shared values.

Records that share a value are linked only to the one with the smallest id. This gives the same
connected components as linking every pair, with one edge per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.text import match_key
from starloom.model import CONTACTS, DEALS, Table
from starloom.operators.components import connected_components
from starloom.operators.skew import skew_join, with_group_aggregates
from starloom.runtime import checkpoint
from starloom.sources.store import TableStore

CONTACT_SURVIVORS = Table(
    "contact_survivors",
    {"contact_id": "bigint", "survivor_id": "bigint", "group_size": "bigint"},
)


def _with_group_min_node(
    df: DataFrame, node_col: str, group_keys: Sequence[str]
) -> DataFrame:
    """Add `hub`, the smallest node with the same `group_keys`. Null keys never match."""
    return with_group_aggregates(df, group_keys, {"hub": f"min({node_col})"})


def find_company_groups(deals: DataFrame) -> DataFrame:
    """Group companies linked by shared contacts and return each company with its group's totals."""
    deals = deals.filter("company_id IS NOT NULL")
    edges = checkpoint(
        _with_group_min_node(
            deals.drop("deal_id"), "company_id", ["contact_id"]
        ).distinct()
    )
    groups = connected_components(
        edges.filter("company_id <> hub").select("company_id", "hub")
    )
    # All of a contact's companies are in one group, so count it only at `hub` to avoid duplicates.
    company_counts = (
        deals.selectExpr("company_id", "1 AS deal", "0 AS contact")
        .union(edges.filter("company_id = hub").selectExpr("company_id", "0", "1"))
        .groupBy("company_id")
        .agg(expr("sum(deal) AS own_deals"), expr("sum(contact) AS own_contacts"))
    )
    members = company_counts.join(
        groups.toDF("company_id", "component"), "company_id", "left"
    )
    return with_group_aggregates(
        checkpoint(members.selectExpr("*", "nvl(component, company_id) AS group_id")),
        ["group_id"],
        {
            "companies": "count(*)",
            "contacts": "sum(own_contacts)",
            "deals": "sum(own_deals)",
        },
    ).select("company_id", "group_id", "companies", "contacts", "deals")


def find_duplicate_contacts(contacts: DataFrame, deals: DataFrame) -> DataFrame:
    """Return contacts that share an email, or a name within a company, with their `survivor_id`."""
    match_keys = contacts.selectExpr(
        "contact_id",
        *(f"{match_key(column)} AS {column}" for column in CONTACTS.table.attributes),
    )
    company_contacts = checkpoint(
        skew_join(deals.drop("deal_id").distinct(), match_keys, "contact_id", "inner")
    )
    same_email = _with_group_min_node(match_keys, "contact_id", ["email"])
    same_name = _with_group_min_node(
        company_contacts, "contact_id", ["firstname", "lastname", "company_id"]
    )
    edges = same_email.select("contact_id", "hub").union(
        same_name.select("contact_id", "hub")
    )
    return connected_components(edges.filter("contact_id <> hub")).toDF(
        "contact_id", "survivor_id"
    )


def merge_contacts(store: TableStore) -> DataFrame:
    """Deduplicate contacts and remap deals to the surviving contacts in a single commit.

    Returns the mapping from every contact to its survivor, which is written in the same commit.
    """
    contacts = store.read(CONTACTS.table)
    deals = store.read(DEALS.table)
    duplicates = find_duplicate_contacts(contacts, deals)
    non_survivors = duplicates.filter("contact_id <> survivor_id")
    duplicates_with_size = with_group_aggregates(
        duplicates, ["survivor_id"], {"size": "count(*)"}
    )
    tables = {
        CONTACTS.table: contacts.join(non_survivors, "contact_id", "left_anti"),
        DEALS.table: skew_join(deals, non_survivors, "contact_id").selectExpr(
            "deal_id", "nvl(survivor_id, contact_id) AS contact_id", "company_id"
        ),
        CONTACT_SURVIVORS: contacts.join(
            duplicates_with_size, "contact_id", "left"
        ).selectExpr(
            "contact_id",
            "nvl(survivor_id, contact_id) survivor_id",
            "nvl(size, 1) group_size",
        ),
    }
    store.commit(store.write_all(tables))
    return store.read(CONTACT_SURVIVORS)
