"""Test JSON parsing and export against Python's standard library parser."""

import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.functions import strict_json
from tablewright.operators import reshape
from tablewright.operators.json_structure import profile_json_structure
from tablewright.plans.exchange import export_nested_json
from tablewright.plans.parsing import json_array_rows, json_columns
from tests.support import assert_rows_equal, create_df, query_duckdb, collect_tuples


def parse_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def get_typed_field(obj: object, field_name: str, expected_type: type) -> object:
    value = obj.get(field_name) if isinstance(obj, dict) else None
    is_valid = type(value) is expected_type and (
        expected_type is not int or -(2**63) <= value < 2**63
    )
    return value if is_valid else None


def load_parsed_attrs(data_dir: str) -> list[tuple]:
    rows = query_duckdb(data_dir, "SELECT DISTINCT posting_id, attrs FROM postings")
    return [(posting_id, text, parse_json_object(text)) for posting_id, text in rows]


def test_json_columns_matches_python_parser(spark, any_dir):
    expected = [
        (
            posting_id,
            None if text is None else attrs is not None,
            get_typed_field(get_typed_field(attrs, "device", dict), "os", str),
            get_typed_field(get_typed_field(attrs, "device", dict), "build", int),
            get_typed_field(attrs, "attempt", int),
            get_typed_field(attrs, "verified", bool),
        )
        for posting_id, text, attrs in load_parsed_attrs(any_dir)
    ]
    assert_rows_equal(json_columns(spark, any_dir), expected)


def test_json_array_rows_matches_python_parser(spark, any_dir):
    expected = [
        (
            posting_id,
            position,
            get_typed_field(split, "code", str),
            get_typed_field(split, "cents", int),
        )
        for posting_id, _, attrs in load_parsed_attrs(any_dir)
        for position, split in enumerate(
            get_typed_field(attrs, "splits", list) or [], start=1
        )
    ]
    assert_rows_equal(json_array_rows(spark, any_dir), expected)


def test_exported_json_matches_source_tables(spark, any_dir, tmp_path):
    documents_sql = """
        SELECT account_id, {
            account_id: account_id, holder_name: holder_name, address: address, products: products,
            open_holds: (
                SELECT coalesce(list({hold_id: hold_id, amount: amount} ORDER BY hold_id), [])
                FROM account_holds h WHERE h.account_id = a.account_id AND ends_at IS NULL
            )
        }
        FROM accounts a ORDER BY account_id"""
    expected = [
        (key, len(document["open_holds"]), document)
        for key, document in query_duckdb(any_dir, documents_sql)
    ]
    exported = sorted(collect_tuples(export_nested_json(spark, any_dir, str(tmp_path))))
    assert [
        (key, count, json.loads(text, parse_float=Decimal))
        for key, count, text in exported
    ] == expected

    lines = [
        line.decode()
        for file in tmp_path.glob("documents/part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert sorted(lines) == sorted(text for _, _, text in exported)


def test_oversized_unrelated_fields_do_not_affect_extraction(spark):
    extra_fields = [
        f'"x": {"[" * 50_000}{"]" * 50_000}',
        f'"x": {"9" * 5000}',
        f'"{"n" * 60_000}": 1',
        '"n": 0',
    ]
    documents = [
        f'{{{extra_field}, "n": 7, "list": [{{"n": 8}}]}}'
        for extra_field in extra_fields
    ]
    df = create_df(
        spark, [(text,) for text in (*documents, documents[0][:-1])], "text string"
    )
    fields = {"n": ("n", "bigint")}
    assert_rows_equal(
        reshape.json_columns(df, "text", fields), [(True, 7)] * 4 + [(False, None)]
    )
    assert_rows_equal(reshape.json_array_rows(df, "text", "list", fields), [(1, 8)] * 4)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


@settings(max_examples=3000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*'[]{}:,1 "', '"a"', '{"a":', '"b":[', "[1,2]", "NaN"]),
        max_size=7,
    ).map("".join)
)
def test_iterative_parser_matches_default_parser(text):
    try:
        parsed = strict_json._parse_iteratively(text)
    except ValueError:
        parsed = strict_json.MALFORMED
    assert parsed == strict_json.parse(text)


def test_profile_json_structure_lists_every_path_and_type(spark):
    documents = [
        '{"a.[\\\\": [1, 1.0, 9223372036854775808, 2], "b": {"c": 1}, "b": null}',
        "true",
        "true",
        "",
        "NaN",
        None,
    ]
    expected = [
        ("$", "object", 1, 1),
        ("$", "boolean", 2, 2),
        ("$", "malformed", 2, 2),
        (r"$.a\.\[\\", "array", 1, 1),
        (r"$.a\.\[\\[]", "integer", 2, 1),
        (r"$.a\.\[\\[]", "number", 2, 1),
        ("$.b", "null", 1, 1),
    ]
    assert_rows_equal(
        profile_json_structure(
            create_df(spark, [(text,) for text in documents], "text string"), "text"
        ),
        expected,
    )
