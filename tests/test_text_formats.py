"""Tests comparing CSV, JSON and HTML parsing with Python's standard library parsers on generated text."""

import csv
import io
import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.functions.csv_text import split_cells, split_records
from rollbook.functions.json_text import parse_json_objects
from rollbook.plans.api.bodies import reply_fields_flat
from rollbook.plans.exams.scores import html_table_cells
from rollbook.sources.html_tables import extract_html_cells, extract_html_table_rows
from rollbook.sources.replies import validate_replies, extract_flat_records
from tests.plain_html import parse_page_grids
from tests.support import (
    to_multiset,
    make_df,
    read_notice_keys,
    rows_of,
    read_table_rows,
    write_tables,
)

# Each example is a batch of texts that triggers a Spark job, so limit the examples and disable shrinking.
batch_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def batch_of(strategy):
    return st.lists(strategy, min_size=60, max_size=60)


def concatenated_fragments(fragments):
    return st.lists(st.sampled_from(fragments), max_size=14).map("".join)


json_values = st.recursive(
    st.sampled_from([None, True, 7, "x", "", "{", '{"ID": "inner"}', "ü/𠃣"]),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["ID", "a"]), children),
    max_leaves=6,
)


def evaluate(spark, texts, expression):
    return [
        value
        for (value,) in rows_of(
            make_df(spark, "text string", [(text,) for text in texts]).select(
                expression
            )
        )
    ]


@batch_settings
@given(
    batch_of(
        concatenated_fragments(
            ["a", "𠃣", " ", ",", ",", '"', '""', "\n", "\r\n", "\\"]
        )
    )
)
def test_csv_splitting_matches_stdlib_including_unbalanced_quotes(spark, texts):
    expected = [
        [record for record in csv.reader(io.StringIO(text, newline="")) if record]
        for text in texts
    ]
    assert (
        evaluate(spark, texts, F.transform(split_records("text"), split_cells))
        == expected
    )


def get_usable_flags(spark, texts):
    replies = make_df(
        spark,
        "entity string, http_status int, body string",
        [("school", 200, text) for text in texts],
    )
    return [
        usable
        for (usable,) in rows_of(validate_replies(replies.coalesce(1)).select("usable"))
    ]


def test_long_quoted_cell_is_not_truncated(spark):
    note = 'say "hi",\n' * 200_000
    text = 'a,"' + note.replace('"', '""') + '"\r\n'
    assert evaluate(spark, [text], F.transform(split_records("text"), split_cells)) == [
        [["a", note]]
    ]


@batch_settings
@given(
    batch_of(
        st.tuples(
            json_values,
            st.integers(0, 2),
            st.sampled_from(["", "", " \n", "]", "}", ",{}", ",{}]", "x"]),
        )
    )
)
def test_json_validation_matches_stdlib(spark, cases):
    def is_json_object_or_array(text):
        try:
            return isinstance(json.loads(text), dict | list)
        except ValueError:
            return False

    texts = [
        json.dumps(value)[: -trim_length or None] + suffix
        for value, trim_length, suffix in cases
    ]
    assert get_usable_flags(spark, texts) == [
        is_json_object_or_array(text) for text in texts
    ]


def test_rejects_nonstandard_json(spark):
    texts = [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        "{a: 1}",
        "[1,]",
        '["\t"]',
        '["\\q"]',
        "[] // note",
        None,
    ]
    assert not any(get_usable_flags(spark, texts))


@batch_settings
@given(batch_of(json_values.filter(lambda value: isinstance(value, dict | list))))
def test_only_json_objects_are_parsed_as_records(spark, documents):
    expected_counts = [
        sum(isinstance(item, dict) for item in value) if isinstance(value, list) else 1
        for value in documents
    ]
    records = parse_json_objects("text", "struct<ID string, a struct<ID string>>")
    assert (
        evaluate(spark, map(json.dumps, documents), F.size(records)) == expected_counts
    )


def test_flattening_preserves_number_literals_and_handles_nested_values(spark):
    body = '[{"ID": null, "n": [1.50, -0, 1E3, {"deep": [[false]]}], "none": {}, "half": "\\ud83d"}, 3, {}]'
    replies = make_df(
        spark,
        "school_id bigint, entity string, parent_id string, body string",
        [(5, "school", None, body)],
    )
    records = (
        extract_flat_records(replies)
        .select("record_no", "record_key", "fields")
        .collect()
    )
    expected_fields = {
        "ID": None,
        "n.0": "1.50",
        "n.1": "-0",
        "n.2": "1E3",
        "n.3.deep.0.0": "false",
        "half": "?",
    }
    assert records == [(1, "5", expected_fields), (2, "5", {})]


def test_flattens_deeply_nested_replies_and_quarantines_only_malformed_ones(
    spark, tmp_path
):
    bodies = ['{"a":' * depth + "1" + "}" * depth for depth in (1100, 300_000)] + [
        '{"a":',
        '"text"',
    ]
    replies = [
        (reply_id, 1, None, "school", None, None, 200, body)
        for reply_id, body in enumerate(bodies)
    ]
    fields = reply_fields_flat(
        spark, write_tables(tmp_path, api_replies=replies), str(tmp_path)
    )
    assert dict(rows_of(fields.select("reply_id", "field"))) == {
        0: ".".join("a" * 1100),
        1: ".".join("a" * 300_000),
    }
    expected_notices = {(1, "malformed_body", "2"), (1, "malformed_body", "3")}
    assert read_notice_keys(spark, tmp_path) == expected_notices


def reference_html_cells(pages):
    return [
        (path, table_no, *position, *cell)
        for path, page in pages
        for table_no, (_, grid) in enumerate(parse_page_grids(page))
        for position, cell in grid.items()
    ]


HTML_FRAGMENTS = [
    *[
        "<table>",
        "</TABLE>",
        "<tr>",
        "</tr>",
        "<td>",
        "<td>",
        "<TH>",
        "</td>",
        "<tbody>",
        "<track>",
        "<br/>",
    ],
    *[
        "<td colspan=2>",
        "<th rowspan='3' COLSPAN=\"2\">",
        "<td colspan=x data-rowspan=2>",
        '<a title="a > b">',
    ],
    *[
        "<!-- <td> -->",
        "<script>'<table>'</script>",
        "a",
        " b&nbsp;\n",
        "&amp;lt;",
        "1 < 2",
    ],
]


@batch_settings
@given(batch_of(concatenated_fragments(HTML_FRAGMENTS)))
def test_html_cell_extraction_matches_reference_parser(spark, bodies):
    pages = [
        (str(index), f"<table><tr><td>{body}") for index, body in enumerate(bodies)
    ]
    assert to_multiset(
        extract_html_cells(make_df(spark, "file_path string, html string", pages))
    ) == to_multiset(reference_html_cells(pages))


def test_exam_report_cells_match_reference_parser(spark, data_dir):
    pages = [
        (row["file_path"], row["html"])
        for row in read_table_rows(data_dir, "exam_reports")
    ]
    assert to_multiset(html_table_cells(spark, data_dir)) == to_multiset(
        reference_html_cells(page for page in pages if page[0].endswith(".html"))
    )


def test_rowspans_shift_later_cells_right_and_leave_gaps_in_short_rows(spark):
    page = "<table><tr><td rowspan=2>a<td>b<td rowspan=9>c<tr><td>d<td>e<tr></table>"
    pages = make_df(spark, "html string", [(page,), ("<p>no table",)])
    assert rows_of(extract_html_table_rows(pages, 0)) == [
        ([["a", "b", "c"], ["a", "d", "c", "e"], ["", "", "c"]],),
        (None,),
    ]


def test_large_colspan_covers_all_spanned_columns(spark):
    pages = make_df(
        spark, "html string", [("<table><tr><td colspan=25000>wide<td>next</table>",)]
    )
    expected_cells = [(col_no, "wide") for col_no in range(25_000)] + [(25_000, "next")]
    assert (
        sorted(rows_of(extract_html_cells(pages).select("col_no", "cell_text")))
        == expected_cells
    )

    page = "<table><tr><th colspan=1000000001>a<th>b<tr><td colspan=1000000000>c<td>d<td>e</table>"
    tables = extract_html_table_rows(make_df(spark, "html string", [(page,)]), 0)
    assert rows_of(tables) == [([["a", "a", "b"], ["c", "d", "e"]],)]
