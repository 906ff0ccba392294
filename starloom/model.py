"""The data model: CRM entities and the tables they are loaded into.

Operators take these declarations as arguments, so adding an entity or dimension only requires a
new declaration here.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import parse_qs, urlsplit

MAX_TEXT_LENGTH = 255
VALIDITY_COLUMNS = {"start_date": "timestamp_ntz", "end_date": "timestamp_ntz"}


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and column types. The primary key, if any, is the first column."""

    name: str
    types: dict[str, str]
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


@dataclass(frozen=True, eq=False)
class Field:
    """A warehouse column, populated from a property or from the first link of an association."""

    column: str
    type: str
    from_property: str | None = None
    from_association: str | None = None
    parent: Entity | None = None

    @property
    def path(self) -> str:
        if self.from_association:
            return f"associations.{self.from_association}"
        return f"properties.{self.from_property}"


@dataclass(frozen=True, eq=False)
class Entity:
    """A CRM object type, with its API endpoint and its mapping to a warehouse table."""

    name: str
    endpoint: str
    table_name: str
    key: str
    fields: tuple[Field, ...]

    @cached_property
    def table(self) -> Table:
        return Table(self.table_name, {self.key: "bigint"} | value_types([self]))

    def requested(self, query_param: str) -> list[str]:
        """Return the `properties` or `associations` listed in the endpoint's query string."""
        values = parse_qs(urlsplit(self.endpoint).query).get(query_param, [])
        return [name for value in values for name in value.split(",")]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list[Entity]:
        return [field.parent for field in self.foreign_keys]


def value_types(entities: Iterable[Entity]) -> dict[str, str]:
    """Map each distinct non-key column of the entities' tables to its type."""
    return {field.column: field.type for entity in entities for field in entity.fields}


def build_scd2_table(name: str, source: Table) -> Table:
    """Define an SCD Type 2 table: one row per version, valid from start_date until end_date."""
    return Table(name, {"surrogate_key": "bigint"} | source.types | VALIDITY_COLUMNS)


def build_scd3_table(name: str, source: Table) -> Table:
    """Define an SCD Type 3 table: each attribute is preceded by its value at the previous load."""
    types = {source.key: source.types[source.key]}
    for column in source.attributes:
        types[f"previous_{column}"] = types[column] = source.types[column]
    return Table(name, types)


# Request paths, property names and association types must match the CRM API exactly.
CONTACTS = Entity(
    name="contacts",
    endpoint="/crm/v3/objects/contacts",
    table_name="dim_contacts",
    key="contact_id",
    fields=(
        Field("firstname", "string", from_property="firstname"),
        Field("lastname", "string", from_property="lastname"),
        Field("email", "string", from_property="email"),
    ),
)
COMPANIES = Entity(
    name="companies",
    endpoint="/crm/v3/objects/companies",
    table_name="dim_companies",
    key="company_id",
    fields=(Field("name", "string", from_property="name"),),
)
DEALS = Entity(
    name="deals",
    endpoint="/crm/v3/objects/deals?associations=contacts,companies",
    table_name="dim_deals",
    key="deal_id",
    fields=(
        Field("contact_id", "bigint", from_association="contacts", parent=CONTACTS),
        Field("company_id", "bigint", from_association="companies", parent=COMPANIES),
    ),
)
PRODUCTS = Entity(
    name="products",
    endpoint="/crm/v3/objects/products?properties=description,name,price",
    table_name="dim_products",
    key="product_id",
    fields=(
        Field("name", "string", from_property="name"),
        Field("description", "string", from_property="description"),
        Field("price", "float", from_property="price"),
    ),
)
LINE_ITEMS = Entity(
    name="line_items",
    endpoint="/crm/v3/objects/line_item?associations=deals,products",
    table_name="fact_line_items",
    key="line_item_id",
    fields=(
        Field("deal_id", "bigint", from_association="deals", parent=DEALS),
        Field("product_id", "bigint", from_property="hs_product_id", parent=PRODUCTS),
        Field("quantity", "int", from_property="quantity"),
    ),
)

# In load order: every parent comes before the entities that reference it.
ENTITIES = (CONTACTS, COMPANIES, DEALS, PRODUCTS, LINE_ITEMS)
CHILD_ENTITIES = tuple(entity for entity in ENTITIES if entity.parents)
WAREHOUSE_TABLES = tuple(entity.table for entity in ENTITIES)

# The non-key columns of all five tables, descriptive ones first, for multi-entity DataFrames.
VALUE_COLUMNS = list(
    value_types(sorted(ENTITIES, key=lambda entity: bool(entity.parents)))
)

PRODUCT_STAGING = Table("stg_products", PRODUCTS.table.types)
PRODUCT_HISTORY = build_scd2_table("dim2_products", PRODUCTS.table)
PRODUCT_PREVIOUS = build_scd3_table("dim3_products", PRODUCTS.table)

# The output folder and tables for each of the three daily loads.
LOAD_FOLDERS = {
    "warehouse": WAREHOUSE_TABLES,
    "product_history": (PRODUCT_HISTORY,),
    "product_previous": (PRODUCT_PREVIOUS,),
}

PAGES = Table(
    "crm_pages",
    {
        "entity": "string",
        "snapshot_ts": "timestamp_ntz",
        "page_no": "bigint",
        "status": "int",
        "body": "string",
        "landed_at": "timestamp_ntz",
    },
)
# Pages fetched by this package also record the request path and pagination cursor.
FETCHED_PAGES = Table(PAGES.name, PAGES.types | {"path": "string", "cursor": "string"})
LINE_ITEM_RECORDS = Table(
    "line_item_records",
    {
        "line_item_id": "bigint",
        "snapshot_ts": "timestamp_ntz",
        "seq": "bigint",
        "deal_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "created_at": "timestamp_ntz",
        "landed_at": "timestamp_ntz",
    },
)
PRODUCT_SNAPSHOTS = Table(
    "product_snapshots",
    {
        "product_id": "bigint",
        "snapshot_ts": "timestamp_ntz",
        "name": "string",
        "description": "string",
        "price": "float",
        "landed_at": "timestamp_ntz",
    },
)

# Key columns for pages and records, and the ordering columns that determine the latest record.
PAGE_KEY = ["entity", "snapshot_ts", "page_no"]
RECORD_KEY = [*PAGE_KEY, "pos"]
RECORD_ORDER = ["snapshot_ts", "page_no", "pos"]
LINE_ITEM_ORDER = ["snapshot_ts", "seq"]
