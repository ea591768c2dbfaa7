from itertools import groupby

from rollbook.llm.spans import merge_spans_by_document
from tests.support import executed_plan, make_df, rows_of


def reference_merge_spans(spans):
    covered_offsets = sorted(
        {offset for start, end in spans for offset in range(start, end)}
    )
    runs = (
        [offset for _, offset in run]
        for _, run in groupby(
            enumerate(covered_offsets), lambda pair: pair[1] - pair[0]
        )
    )
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def test_merges_nested_adjacent_and_duplicate_spans(spark, dice):
    starts_by_key = {
        key: dice.choices(range(100), k=dice.randint(1, 25)) for key in range(50)
    }
    spans_by_key = {
        key: [(start, start + dice.randint(1, 12)) for start in starts]
        for key, starts in starts_by_key.items()
    }
    spans_by_key[50] = [(0, 5), (0, 9), (2, 9), (2**31 - 9, 2**31 - 1)] * 1000
    rows = [(key, *span) for key, spans in spans_by_key.items() for span in spans]
    merged_df = merge_spans_by_document(
        make_df(spark, "key int, start int, end int", rows)
    )
    assert dict(rows_of(merged_df)) == {
        key: reference_merge_spans(spans) for key, spans in spans_by_key.items()
    }
    assert "collect_list" not in executed_plan(merged_df)
