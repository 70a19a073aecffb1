from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reloadable.audits.exports import detect_schema_drift
from reloadable.functions.strict_json import MAX_DEPTH
from reloadable.plans import export_ingest
from reloadable.queries.exports import daily_extract
from reloadable.sources.datasets import STREAM_SCHEMAS
from reloadable.sources.exports import extract_day, parse_lines
from reloadable.sources.inline import create_inline_df
from tests.support import JAN_15, MAY_1, bag, run_duckdb_query


def export_lines(spark, raw_lines, export_id=1):
    rows = [
        (export_id, line_no, JAN_15, text)
        for line_no, text in enumerate(raw_lines, start=1)
    ]
    return create_inline_df(spark, rows, STREAM_SCHEMAS["export_lines"])


def parse_json_object(text):
    """Parse a line with Python's JSON parser, returning None unless it is a single JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_order_fields(text):
    """Return the order number and status, using None for a missing or invalid value."""
    fields = parse_json_object(text) or {}
    order_no = fields.get("order_no")
    status = fields.get("status")
    return (
        order_no if type(order_no) is int and 0 <= order_no < 2**63 else None,
        status if isinstance(status, str) else None,
    )


def test_parse_errors_list_every_invalid_field(spark):
    # These synthetic lines are deliberately corrupted for the test.
    expected = {
        ' {"unit_price": 1e2, "order_no": -0, "x": {"qty": "n", "qty": 1}}\n': "",
        '{"order_\\u006eo": 9223372036854775807, "unit_price": 5, "qty": null}': "",
        '{"order_no": 9223372036854775808, "unit_price": "5"}': "bad_order_no,bad_unit_price",
        '{"order_no": 1.0, "qty": 1e0, "unit_price": 1}': "bad_order_no,bad_qty",
        '{"order_no": -1, "unit_price": 1, "status": 7}': "bad_order_no,bad_status",
        '{"Order_No": 1, "unit_price": null}': "no_order_no,no_unit_price",
        '{"order_no": 1, "unit_price": 1, "product": []}': "bad_product",
        '{"order_no": 1, "unit_price": NaN}': "not_json",
        '{"order_no": 01, "unit_price": 1}': "not_json",
        '{"order_no": 1, "unit_price": 1}],"seal":0}': "not_json",
        '{"order_no": 1, "unit_price": 1},{}': "not_json",
        None: "not_json",
    }
    parsed = parse_lines(export_lines(spark, expected))
    assert dict(parsed.select("raw_line", "faults").collect()) == expected


@pytest.mark.parametrize("value", ['{"a": 1, "a": 2}', '[{"b": {"a": 1, "a": 2}}, 3]'])
def test_nested_object_with_duplicate_keys_invalidates_only_its_field(spark, value):
    line = f'{{"status": {value}, "order_no": 1, "unit_price": 1}}'
    parsed = parse_lines(export_lines(spark, [line])).first()
    assert (parsed.faults, parsed.order_no) == ("bad_status", 1)


JSON_FRAGMENTS = [
    '],"items":[',
    '],"x":[',
    '{"order_no":7}',
    '{"_seal":"0"}',
    "null",
    "]}",
    ",",
    "1",
]


@st.composite
def corrupted_lines(draw):
    """Generate synthetic test lines by deleting characters from JSON or inserting fragments."""
    values = (
        st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=5)
    )
    field_names = st.sampled_from(["order_no", "status", "extra"])
    fields = draw(st.dictionaries(field_names, values | st.lists(values, max_size=2)))
    text = json.dumps(fields, ensure_ascii=draw(st.booleans()))
    offset = draw(st.integers(0, len(text)) | st.just(len(text)))
    characters = st.text(" \t\n\x0c{}[],:'\"\\/0-+.e", max_size=2)
    noise = draw(
        characters | st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=4).map("".join)
    )
    return text[:offset] + noise + text[offset + draw(st.integers(0, 1)) :]


def has_no_surrogate(text):
    """Check that the text has no escaped surrogates.

    Corrupting a line can leave an unpaired surrogate, which UTF-8 cannot encode.
    """
    return "\\ud" not in text


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(corrupted_lines().filter(has_no_surrogate), min_size=30, max_size=60))
def test_parser_matches_python_reference(spark, raw_lines):
    parsed = parse_lines(export_lines(spark, raw_lines))
    expected = [
        (text, parse_json_object(text) is None, *parse_order_fields(text))
        for text in raw_lines
    ]
    assert bag(
        parsed.selectExpr("raw_line", "faults = 'not_json'", "order_no", "status")
    ) == bag(expected)


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_daily_extract_matches_python_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    query = f"SELECT DISTINCT * FROM export_lines WHERE export_date = '{JAN_15}'"
    lines = run_duckdb_query(data_dir, query)
    expected = []
    for export_id, line_no, date, text in bag(lines):
        order_no, status = parse_order_fields(text)
        if order_no is not None:
            expected.append(
                (export_id, line_no, f"ORD-{date}-{order_no:03d}", status, date)
            )
    extract = daily_extract(spark, data_dir)
    assert bag(extract.drop("updated_at")) == bag(expected)
    assert extract.select("updated_at").dropna().distinct().count() == 1


def test_schema_drift_counts_duplicate_field_once(spark):
    drift = detect_schema_drift(
        export_lines(spark, ['{"a": 1, "b": 2, "b": 3}', "{}"]), expected=["a"]
    )
    assert bag(drift) == bag([(1, "b", "unexpected", 1, 2), (1, "a", "missing", 1, 2)])


def test_partial_file_is_quarantined_until_complete_and_reruns_are_idempotent(
    spark, namespace
):
    def read_rows(table_name, *columns):
        return bag(namespace.table(table_name).read().select(*columns))

    # The second line is deliberately truncated for the test.
    raw_lines = [
        '{"order_no":1,"unit_price":2}',
        '{"order_no":2,',
        '{"order_no":1,"unit_price":3}',
    ]
    manifests = create_inline_df(
        spark, [(1, 7, JAN_15, 3, MAY_1)], STREAM_SCHEMAS["export_manifests"]
    )
    for _ in range(2):
        export_ingest.ingest_exports(
            namespace, export_lines(spark, raw_lines[:2]), manifests
        )
    assert read_rows(
        export_ingest.QUARANTINED_FILES_TABLE, "export_id", "verdict"
    ) == bag([(1, "short")])
    assert not read_rows(export_ingest.ORDERS_TABLE, "order_id")
    assert not read_rows(export_ingest.QUARANTINE_TABLE, "raw_line")

    for _ in range(2):
        export_ingest.ingest_exports(
            namespace, export_lines(spark, raw_lines), manifests
        )
    assert not read_rows(export_ingest.QUARANTINED_FILES_TABLE, "export_id")
    assert read_rows(export_ingest.ORDERS_TABLE, "order_id", "unit_price") == bag(
        [("ORD-2024-01-15-001", 3.0)]
    )
    quarantined = read_rows(export_ingest.QUARANTINE_TABLE, "raw_line", "faults")
    assert quarantined == bag([(raw_lines[1], "not_json")])


def ingest_file(namespace, raw_lines, export_id=1):
    manifest = (export_id, 7, JAN_15, len(raw_lines), MAY_1)
    manifests = create_inline_df(
        namespace.spark, [manifest], STREAM_SCHEMAS["export_manifests"]
    )
    lines = export_lines(namespace.spark, raw_lines, export_id)
    export_ingest.ingest_exports(namespace, lines, manifests)


def test_line_that_closes_one_array_and_opens_another_is_rejected(spark, namespace):
    # These synthetic lines are deliberately malformed for the test.
    raw_lines = [
        '{"order_no":1,"unit_price":1}],"x":[1',
        '{"order_no":2,"unit_price":1}],"items":[{"order_no":99,"unit_price":5}',
        '],"items":[{"order_no":3,"unit_price":1}',
        '{}],"items":[{},{"order_no":4,"unit_price":1}',
    ]
    assert extract_day(export_lines(spark, raw_lines), JAN_15).isEmpty()
    assert detect_schema_drift(export_lines(spark, raw_lines)).isEmpty()
    ingest_file(namespace, raw_lines)
    assert namespace.table(export_ingest.ORDERS_TABLE).read().isEmpty()
    quarantined = namespace.table(export_ingest.QUARANTINE_TABLE).read()
    assert bag(quarantined.select("raw_line", "faults")) == bag(
        [(line, "not_json") for line in raw_lines]
    )


def test_line_exceeding_max_depth_is_reported_as_too_deep(spark):
    def build_nested_json(depth):
        return f'{{"order_no":1,"unit_price":1,"extra":{"[" * (depth - 1)}{"]" * (depth - 1)}}}'

    # The last line is deliberately truncated inside a string for the test.
    raw_lines = [
        build_nested_json(MAX_DEPTH),
        build_nested_json(MAX_DEPTH + 1),
        '{"note":"' + '[\\"' * 50_000,
    ]
    parsed = parse_lines(export_lines(spark, raw_lines)).orderBy("line_no")
    assert [row.faults for row in parsed.collect()] == ["", "too_deep", "not_json"]


@pytest.mark.parametrize("export_ids", [(2, 9), (9, 2)])
def test_latest_export_takes_precedence_regardless_of_arrival_order(
    namespace, export_ids
):
    for export_id in export_ids:
        ingest_file(
            namespace, [f'{{"order_no":1,"unit_price":{export_id}}}'], export_id
        )
    orders = namespace.table(export_ingest.ORDERS_TABLE).read()
    assert bag(orders.select("unit_price")) == bag([(9.0,)])
