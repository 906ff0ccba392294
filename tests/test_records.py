"""Test decoding, flattening and validation of landed pages. The malformed bodies are synthetic."""

import json

from starloom.model import DEALS, ENTITIES, LINE_ITEMS, PRODUCTS
from starloom.operators.pages import decode_pages, extract_objects
from starloom.operators.records import select_entity_records, parse_typed_records
from starloom.operators.selections import get_latest_associations, extract_properties
from starloom.quality import extracts
from tests.builders import (
    company,
    contact,
    day,
    deal,
    links,
    page,
    pages,
    raw_page,
    record,
)
from tests.compare import assert_rows


def test_body_must_be_json_object_with_results_array(spark):
    valid = [
        '{"results":[]}',
        ' {"x":1,\n"results":[{"id":7}]}\n',
        '{"results":[1],"paging":"x"}',
    ]
    invalid = [
        None,
        "",
        "null",
        "<html>",
        '{"results":null}',
        '{"results":{}}',
        '{"Results":[]}',
    ]
    invalid += ['[{"results":[]}]', "{'results':[]}", '{"results":[],"x":NaN}']
    invalid += ['{"results":[{"id":"1"}]', '{"results":[],"paging":{"ne']
    invalid += ['{"results":[]} x', '{"results":[]}}', '{"results":[]},{"results":[]}']
    invalid += ['{"results":[]}],"x":[1', '{"results":[]}],"closed":true} x']
    decoded_df = decode_pages(
        pages(spark, *(raw_page("deals", 1, body) for body in valid + invalid))
    )
    expected = [(body, None) for body in valid] + [
        (body, "bad_body") for body in invalid
    ]
    assert_rows(decoded_df.select("body", "page_fault"), expected)


def test_valid_body_is_ignored_unless_status_is_200(spark):
    pages_df = pages(
        spark, *(page("deals", 1, deal(1, 1, 1), status=s) for s in (None, 207, 500))
    )
    assert_rows(
        decode_pages(pages_df).select("page_fault", "results"),
        [("bad_status", None)] * 3,
    )


def test_malformed_object_does_not_affect_other_objects(spark):
    body = {"results": [3, {"id": 7, "properties": []}, None, company(8, "Kept")]}
    objects_df = extract_objects(
        pages(spark, raw_page("companies", 1, json.dumps(body)))
    )
    assert_rows(
        objects_df.selectExpr("pos", "id", "properties['name']"),
        [(0, None, None), (1, "7", None), (2, None, None), (3, "8", "Kept")],
    )


def test_malformed_association_does_not_affect_other_associations(spark):
    malformed_deal = record(
        1, {"contacts": links(2), "notes": [], "companies": links(3)}
    )
    records_df = parse_typed_records(
        pages(spark, page("deals", 1, malformed_deal)), [DEALS]
    )
    assert_rows(select_entity_records(records_df, DEALS), [(1, 2, 3, day(1), 0, 0)])


def test_duplicate_property_uses_last_value(spark):
    body = '{"results":[{"id":"1","properties":{"name":"a","price":"2","name":"b"}}]}'
    properties_df = extract_properties(
        pages(spark, raw_page("products", 1, body)), PRODUCTS, ["name"]
    )
    assert_rows(properties_df.select("property_value"), [("b",)])


def test_uses_first_association_and_reads_product_id_from_property(spark):
    line_item = record(
        1000, {"deals": links(100), "products": links(8)}, hs_product_id=7, quantity=4
    )
    pages_df = pages(
        spark,
        page(
            "deals",
            1,
            record(100, {"contacts": links(2, 1), "companies": links(10, "x")}),
        ),
        page("line_items", 1, line_item),
    )
    records_df = parse_typed_records(pages_df, ENTITIES)
    assert_rows(select_entity_records(records_df, DEALS), [(100, 2, 10, day(1), 0, 0)])
    assert_rows(
        select_entity_records(records_df, LINE_ITEMS), [(1000, 100, 7, 4, day(1), 0, 0)]
    )


def test_reports_first_validation_error_per_record(spark):
    long_name = "x" * 256
    cases = [
        (contact(1, None, None, None), None),
        (record(None, firstname=long_name, lastname="a", Email="b"), "missing_path"),
        ({"id": "1", "properties": None}, "missing_path"),
        (contact(None, long_name), "null_key"),
        (contact("1.5", long_name), "bad_value"),
        (contact(1, long_name), "too_long"),
    ]
    records_df = parse_typed_records(
        pages(spark, page("contacts", 1, *(c for c, _ in cases))), ENTITIES
    )
    assert_rows(
        records_df.select("pos", "fault"), list(enumerate(error for _, error in cases))
    )


def test_association_requires_an_element_but_not_an_id(spark):
    deals_page = page("deals", 1, deal(1, None, None), record(2, {"contacts": links()}))
    assert_rows(
        extracts.find_missing_paths(pages(spark, deals_page, deals_page)).select(
            "id", "path"
        ),
        [("2", "associations.contacts"), ("2", "associations.companies")],
    )


def test_primary_key_check_compares_ids_numerically_and_ignores_duplicate_pages(spark):
    first_page = page(
        "companies", 1, company("007"), company(8), company(None), company("x")
    )
    last_page = page("companies", 1, company(7), company("x"), page_no=5)
    violations_df = extracts.find_primary_key_violations(
        pages(spark, first_page, first_page, last_page, page("deals", 1, record(7)))
    )
    assert_rows(
        violations_df.drop("entity", "snapshot_ts"),
        [
            (0, 0, "repeated_key", 7, 2, False),
            (5, 0, "repeated_key", 7, 2, True),
            (0, 2, "null_key", None, None, None),
        ],
    )


def test_next_page_cursor_must_exactly_match_landed_page_number(spark):
    def make_page_with_cursor(page_no, after):
        body = json.dumps({"results": [], "paging": {"next": {"after": after}}})
        return raw_page("deals", 1, body, page_no)

    failed_page = raw_page("deals", 1, None, page_no=3, status=None)
    pages_df = pages(
        spark,
        make_page_with_cursor(0, 3),
        make_page_with_cursor(1, "03"),
        make_page_with_cursor(2, None),
        failed_page,
    )
    errors_df = extracts.find_page_errors(pages_df).select("page_no", "problem")
    assert_rows(errors_df, [(1, "next_page_missing"), (3, "bad_status")])


def test_property_drift_compares_with_previous_non_empty_extract(spark):
    pages_df = pages(
        spark,
        page("tickets", 1, record(1, a="", b=None)),
        page("tickets", 2),
        page("tickets", 3, record(1, a=None), {"id": "2"}),
        page("tickets", 4, record(1, b="x")),
    )
    assert_rows(
        extracts.detect_property_drift(pages_df).drop("entity"),
        [
            (day(1), "a", 1, 1, 1, "kept"),
            (day(1), "b", 1, 1, 0, "kept"),
            (day(3), "a", 2, 1, 0, "kept"),
            (day(3), "b", 2, 0, 0, "dropped"),
            (day(4), "a", 1, 0, 0, "dropped"),
            (day(4), "b", 1, 1, 1, "added"),
        ],
    )


def test_associations_keep_original_positions_when_invalid_links_are_dropped(spark):
    latest_deal = record(
        1, {"contacts": links(5, None, "x", "06", 5, 6), "companies": links(9)}
    )
    pages_df = pages(
        spark, page("deals", 1, deal(1, 4, 9)), page("deals", 2, latest_deal)
    )
    assert_rows(
        get_latest_associations(pages_df, {DEALS: ["contacts"]}).select(
            "linked_id", "link_pos", "mentions"
        ),
        [(5, 0, 2), (6, 3, 2)],
    )
