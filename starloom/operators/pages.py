"""Decode API responses and unpack them into CRM objects.

A page is *valid* if its status is 200 and its body is a JSON object with a `results` array.

A page can be delivered more than once. Deduplicating here would shuffle every response body, the
largest data in the pipeline, so duplicates are passed through: keyed merges are unaffected by them,
and checks deduplicate their few findings instead. Jobs that emit or count every record call
`deduplicate_pages` first.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.model import PAGE_KEY
from starloom.operators.skew import skew_join

# The `pos` of a row that represents a whole page rather than one of its records.
PAGE_LEVEL_POS = -1

ASSOCIATION_SCHEMA = "struct<results:array<struct<id:string>>>"
OBJECT_FIELD_TYPES = {
    "id": "string",
    "properties": "map<string,string>",
    "associations": f"map<string,{ASSOCIATION_SCHEMA}>",
}
ALL_OBJECT_FIELDS = tuple(OBJECT_FIELD_TYPES)
PAGING_SCHEMA = "struct<next:struct<after:string>>"
STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                     'columnNameOfCorruptRecord', 'error')"""
# The name is random so that a body cannot use it to close or reopen the surrounding envelope.
_SENTINEL_FIELD = f"s{uuid.uuid4().hex[:16]}"


def _parse_body(object_type: str, paging_type: str) -> str:
    """Parse `body` inside an envelope, since `from_json` ignores text after the first value."""
    page_type = f"struct<results:array<{object_type}>,paging:{paging_type},{_SENTINEL_FIELD}:boolean>"
    return f"""from_json(concat('{{"pages_{_SENTINEL_FIELD}":[', body, ',{{"{_SENTINEL_FIELD}":true}}]}}'),
        'pages_{_SENTINEL_FIELD} array<{page_type}>, error string', {STRICT_JSON_OPTIONS})"""


def _unwrap_envelope(envelope: str) -> str:
    pages_expr = f"{envelope}.pages_{_SENTINEL_FIELD}"
    return f"""CASE WHEN {envelope}.error IS NULL AND size({pages_expr}) = 2
        AND get({pages_expr}, 1).{_SENTINEL_FIELD} THEN {pages_expr}[0] END"""


def _parse_object(json_expr: str, parts: Sequence[str]) -> str:
    """Parse one object, handling each association separately to isolate malformed ones."""
    field_types = {part: OBJECT_FIELD_TYPES[part] for part in parts}
    field_exprs = {part: f"object.{part}" for part in parts}
    if "associations" in parts:
        field_types["associations"] = "map<string,string>"
        association_parser = (
            f"(kind, links) -> from_json(links, '{ASSOCIATION_SCHEMA}')"
        )
        field_exprs["associations"] = (
            f"transform_values(object.associations, {association_parser})"
        )
    schema = ", ".join(f"{part} {data_type}" for part, data_type in field_types.items())
    struct_fields = ", ".join(f"{expr} AS {part}" for part, expr in field_exprs.items())
    return f"transform(array(from_json({json_expr}, '{schema}')), object -> struct({struct_fields}))[0]"


def _deduplicate_map_keys(map_expr: str) -> str:
    """Deduplicate a parsed map's keys, keeping the last value as most JSON parsers do."""
    keys_expr = f"map_keys({map_expr})"
    is_last = f"NOT array_contains(slice({keys_expr}, place + 2, size({map_expr})), entry.key)"
    deduplicated_expr = f"map_from_entries(filter(map_entries({map_expr}), (entry, place) -> {is_last}))"
    return f"IF(size(array_distinct({keys_expr})) < size({map_expr}), {deduplicated_expr}, {map_expr})"


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page key."""
    return pages.dropDuplicates(PAGE_KEY)


def decode_pages(
    pages: DataFrame, parts: Sequence[str] = ALL_OBJECT_FIELDS
) -> DataFrame:
    """Add `results`, `next_page` and `page_fault` (bad_status, bad_body or null).

    Only the object fields named in `parts` are built. A body that matches the declared schema is
    parsed once. Otherwise it is reparsed object by object, so that one malformed object does not
    invalidate the rest of its page.
    """
    object_type = (
        "struct<"
        + ",".join(f"{part}:{OBJECT_FIELD_TYPES[part]}" for part in parts)
        + ">"
    )
    typed_page = _unwrap_envelope("typed")
    fallback_page = _unwrap_envelope("loose")
    return (
        pages.selectExpr(
            "*",
            f"IF(status = 200, {_parse_body(object_type, PAGING_SCHEMA)}, NULL) typed",
        )
        .selectExpr(
            "*",
            f"IF(typed.error IS NULL, NULL, {_parse_body('string', 'string')}) loose",
        )
        .selectExpr(
            "* EXCEPT (typed, loose)",
            f"""coalesce(({typed_page}).results,
                transform(({fallback_page}).results, raw -> {_parse_object("raw", parts)})) AS results""",
            f"""coalesce(({typed_page}).paging,
                from_json(({fallback_page}).paging, '{PAGING_SCHEMA}')).next.after AS next_page""",
        )
        .selectExpr(
            "*",
            """CASE WHEN NOT status <=> 200 THEN 'bad_status'
                    WHEN results IS NULL THEN 'bad_body' END AS page_fault""",
        )
    )


def explode_results(
    pages: DataFrame, parts: Sequence[str] = ALL_OBJECT_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per object, with its position `pos` and the page columns in `keep`.

    A page without objects produces one row with `pos` set to PAGE_LEVEL_POS, so that invalid pages
    and empty extracts can be detected. Output from `decode_pages` is not decoded again.
    """
    decoded = pages if "results" in pages.columns else decode_pages(pages, parts)
    properties_expr = f"{_deduplicate_map_keys('object.properties')} AS properties"
    field_exprs = [
        properties_expr if part == "properties" else f"object.{part}" for part in parts
    ]
    return decoded.selectExpr(
        *PAGE_KEY, *keep, "page_fault", "posexplode_outer(results) AS (pos, object)"
    ).selectExpr(
        *PAGE_KEY,
        f"coalesce(pos, {PAGE_LEVEL_POS}) pos",
        *field_exprs,
        "page_fault",
        *keep,
    )


def extract_objects(
    pages: DataFrame, parts: Sequence[str] = ALL_OBJECT_FIELDS
) -> DataFrame:
    """Return one row per object in the valid pages, excluding page-level rows."""
    return explode_results(pages, parts).filter(f"pos <> {PAGE_LEVEL_POS}")


def group_rejects_by_page(rejects: DataFrame) -> DataFrame:
    """Collect each page's distinct rejects into an array, which is bounded by the page size."""
    return rejects.groupBy(PAGE_KEY).agg(
        F.expr("collect_set(struct(pos, reason)) AS rejects")
    )


def with_raw_content(page_rejects: DataFrame, pages: DataFrame) -> DataFrame:
    """Explode `group_rejects_by_page` output to one row per reject, with raw JSON as `content`.

    The JSON is joined in after validation, so that valid records never have to carry it.
    """
    return (
        deduplicate_pages(skew_join(pages, page_rejects, PAGE_KEY, "inner"))
        .selectExpr("*", "from_json(body, 'results array<string>').results AS texts")
        .selectExpr(*PAGE_KEY, "status", "body", "texts", "inline(rejects)")
        .selectExpr(
            *PAGE_KEY,
            "pos",
            "reason",
            "status",
            f"IF(pos = {PAGE_LEVEL_POS}, body, get(texts, pos)) AS content",
        )
    )
