"""Test the iterative JSON parser and the replies that only it can parse. Malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.functions.json_walk import (
    Number,
    conform_to_shape,
    leaves,
    parse_document,
    spelled,
    walk,
)
from rollbook.plans.api.bodies import reply_fields_flat
from rollbook.plans.api.changes import student_grade_history
from rollbook.sources.cache import refresh_cached_snapshot
from rollbook.sources.entities import ROOT_ENTITIES
from rollbook.sources.replies import validate_replies, parse_records
from rollbook.sources.service import RecordedReplySource
from rollbook.sources.tables import TABLE_SCHEMAS
from rollbook.streaming.replies import stream_latest_replies
from tests.messy_district import START
from tests.support import make_df, rows_of, write_tables

DEEPLY_NESTED_JSON = '{"a":[' * 15_000 + "1" + "]}" * 15_000
LONG_NUMBER = "7" * 1100
TOKENS = [
    *'{}[]:,"\\ \n\v-',
    '"a"',
    '"a":',
    '"\\u00e9\\n"',
    '"\t"',
    "0",
    "12",
    "1.",
    ".5",
    "1e+3",
]
TOKENS += ["true", "nul", "NaN", "٣"]

values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["a", "b", "{", ""]), children),
    max_leaves=8,
)


def outcome(parse, text):
    try:
        return parse(text)
    except ValueError:
        return ValueError


def strictly(text):
    return json.loads(text, parse_int=str, parse_float=str, parse_constant=int)


@settings(max_examples=1000, deadline=None)
@given(
    values,
    st.integers(0, 40),
    st.integers(0, 2),
    st.lists(st.sampled_from(TOKENS), max_size=2).map("".join),
)
def test_parser_matches_stdlib_on_valid_and_malformed_json(
    value, offset, delete_count, inserted_text
):
    text = json.dumps(value)
    text = text[:offset] + inserted_text + text[offset + delete_count :]
    assert outcome(walk, text) == outcome(strictly, text)


@given(values)
def test_serialization_and_flattening_match_recursive_implementations(value):
    def flatten_recursively(node, path):
        if not isinstance(node, dict | list):
            return {
                ".".join(path): (
                    node if node is None or isinstance(node, str) else json.dumps(node)
                )
            }
        children = node.items() if isinstance(node, dict) else enumerate(node)
        return {
            leaf_path: leaf
            for key, child in children
            for leaf_path, leaf in flatten_recursively(child, [*path, str(key)]).items()
        }

    text = json.dumps({"top": value}, ensure_ascii=False, separators=(",", ":"))
    assert spelled(walk(text)) == text
    assert leaves(walk(text)) == flatten_recursively({"top": value}, [])


@pytest.mark.parametrize(
    "text",
    [
        DEEPLY_NESTED_JSON[:-1],
        DEEPLY_NESTED_JSON + "}",
        DEEPLY_NESTED_JSON.replace("1]", "1}"),
        DEEPLY_NESTED_JSON.replace("1", "01"),
    ],
    ids=len,
)
def test_detects_syntax_errors_at_any_depth(text):
    assert (
        parse_document(text) is None
        and spelled(parse_document(DEEPLY_NESTED_JSON)) == DEEPLY_NESTED_JSON
    )


def test_conform_to_shape_coerces_mismatched_types_to_string_or_null():
    record = {
        "ID": Number("1.50"),
        "Name": [True, {}],
        "Q1": "",
        "List": [{"x": "y"}, 3],
        "Other": 1,
    }
    shape = {
        "ID": None,
        "Name": None,
        "Q1": {"Start": None},
        "List": [{"x": None}],
        "Absent": None,
    }
    expected = {
        "ID": "1.50",
        "Name": "[true,{}]",
        "Q1": None,
        "List": [{"x": "y"}, None],
        "Absent": None,
    }
    assert conform_to_shape(record, shape) == expected


def test_parsed_fields_are_consistent_across_parsers(spark):
    extra_fields = [
        '"x": 1',
        f'"x": {DEEPLY_NESTED_JSON}',
        f'"x": {LONG_NUMBER}',
        f'"{"k" * 60_000}": 1',
        f'"x": "{"s" * 21_000_000}"',
    ]
    bodies = [
        f'{{"Period": [{{"ID": 5, {extra_field}, "Name": "Chör", "Section": [1]}}, 7, {{}}]}}'
        for extra_field in extra_fields
    ]
    replies = [
        {"entity": "classes", "http_status": 200, "body": body} for body in bodies
    ]
    validated_df = validate_replies(
        make_df(spark, TABLE_SCHEMAS["api_replies"], replies)
    )
    records = validated_df.select(
        "usable",
        parse_records("classes", "struct<ID string, Name string, Section string>"),
    ).collect()
    assert records == [(True, [("5", "Chör", "[1]"), (None, None, None)])] * len(
        extra_fields
    )


def test_jobs_do_not_drop_school_with_deeply_nested_reply(spark, tmp_path):
    bodies = {
        (
            "students",
            None,
        ): f'[{{"ID": "21", "Extra": {DEEPLY_NESTED_JSON}, "LastName": {DEEPLY_NESTED_JSON}}}]',
        ("student_details", "21"): f'{{"Grade": "1st", "ExtID": {LONG_NUMBER}}}',
    }
    other_requests = [
        *((root, None) for root in ROOT_ENTITIES),
        ("student_classes", "21"),
        ("student_custom_fields", "21"),
    ]
    pages = dict.fromkeys(other_requests, "[]") | bodies
    replies = [
        (reply_id, 1, 1, *request, START, 200, body)
        for reply_id, (request, body) in enumerate(pages.items())
    ]
    data_dir = write_tables(tmp_path, api_replies=replies)

    snapshot = refresh_cached_snapshot(
        spark, RecordedReplySource.read(spark, data_dir), str(tmp_path / "cache")
    )
    assert rows_of(snapshot.table("students").select("ID", "LastName")) == [
        ("21", DEEPLY_NESTED_JSON)
    ]
    assert rows_of(snapshot.table("student_details").select("Grade", "ExtID")) == [
        ("1st", LONG_NUMBER)
    ]
    fields = dict(rows_of(reply_fields_flat(spark, data_dir).select("field", "value")))
    assert fields["Extra" + ".a.0" * 15_000] == "1" and fields["ExtID"] == LONG_NUMBER
    assert rows_of(student_grade_history(spark, data_dir).select("grade")) == [("1st",)]
    assert stream_latest_replies(spark, data_dir).count() == len(replies)
