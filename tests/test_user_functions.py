"""Tests for user-defined row filters, derived columns and table functions. The order data is synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rollbook.operators.user_functions import (
    add_derived,
    expand_rows,
    keep_rows,
    registered,
)
from rollbook.plans.exports import shop, shop_rules
from rollbook.plans.exports.querying import query_csv_files
from rollbook.plans.exports.reshaping import reshape_csv_files
from tests.support import (
    to_multiset,
    make_df,
    read_notice_keys,
    read_csv_file,
    rows_of,
    write_tables,
)

RULES_MODULE_SOURCE = """
from pyspark.sql import functions as F
from rollbook.operators.user_functions import add_derived, expand_rows, keep_rows

def tags(listed):
    return listed.str.split(";").explode().dropna().to_frame("Tag")

@F.udtf(returnType="letter string")
class Letters:
    def eval(self, text):
        yield from zip(text)

shout = F.pandas_udf(lambda text: text.str.upper(), "string")
STEPS = [
    keep_rows(lambda name: name != "Bo", "First_Name"),
    add_derived("Loud", shout, "First_Name", after="First_Name"),
    expand_rows(tags, "Tag string", "Tags"),
]
FUNCTIONS = {"shout": shout, "letters": Letters}
"""


@pytest.fixture
def drop(tmp_path):
    (tmp_path / "rules.py").write_text(RULES_MODULE_SOURCE)
    (tmp_path / "drop" / "7").mkdir(parents=True)
    (tmp_path / "drop" / "7" / "Pupils.csv").write_text(
        "Tags,First Name\na;b,Al\nc,Bo\n,Cy\nragged\nd,NA\n"
    )
    return tmp_path


def user_functions(spark) -> list:
    return spark.sql("SHOW USER FUNCTIONS").collect()


def test_reshape_applies_custom_rules_module(spark, drop):
    options = {
        "files": [str(drop / "drop")],
        "columns": ["First_Name", "Tags"],
        "rules": str(drop / "rules.py"),
    }
    result_df = reshape_csv_files(spark, str(drop / "out"), **options)
    assert to_multiset(result_df) == to_multiset(
        [(7, "Al", "AL", "a;b", "a"), (7, "Al", "AL", "a;b", "b")]
    )
    assert read_csv_file(drop / "out" / "7" / "result.csv")[0] == [
        "First_Name",
        "Loud",
        "Tags",
        "Tag",
    ]
    assert {reason for _, reason, _ in read_notice_keys(spark, drop / "out")} == {
        "ragged_record"
    }


def test_udfs_are_unregistered_after_query_succeeds_or_fails(spark, drop):
    def run_query(sql):
        options = {"files": [str(drop / "drop")], "functions": str(drop / "rules.py")}
        return query_csv_files(spark, str(drop / "result.csv"), sql=sql, **options)

    original_functions = user_functions(spark)
    result_df = run_query(
        "SELECT shout(letter) FROM Pupils, LATERAL letters(FirstName) WHERE Tags = 'c'"
    )
    assert user_functions(spark) == original_functions and sorted(
        rows_of(result_df)
    ) == [("B",), ("O",)]
    with pytest.raises(ValueError, match="not valid"):
        run_query("SELECT shout(absent) FROM Pupils")
    assert user_functions(spark) == original_functions


@pytest.mark.parametrize("name", ["upper", "explode", "FIRST_ONE", "a`; b"])
def test_conflicting_or_invalid_udf_name_raises_and_leaves_nothing_registered(
    spark, name
):
    functions = dict.fromkeys(["first_one", name], shop_rules.has_buyer)
    with pytest.raises(ValueError, match="taken"), registered(spark, functions):
        pass
    assert not spark.catalog.functionExists("first_one")


@pytest.mark.parametrize(
    "step", [keep_rows(F.isnull, "absent"), add_derived("ID", F.abs, "id")]
)
def test_step_rejects_missing_or_conflicting_columns(spark, step):
    with pytest.raises(ValueError, match="column"):
        step(spark.range(1))


def test_unit_prices_are_exact_and_round_half_away_from_zero(spark):
    expected_prices = {
        ("0.05", "2"): "0.03",
        ("-0.05", "02"): "-0.03",
        ("10", "3"): "3.33",
        ("2.01", "2"): "1.01",
    }
    expected_prices |= {
        ("999999999.99", "1"): "999999999.99",
        ("-0.0", "999999999"): "0",
    }
    malformed_inputs = [
        ("1.", "1"),
        ("1.005", "1"),
        ("+1", "1"),
        ("1\n", "1"),
        (" 1", "1"),
        ("٣", "1"),
        ("1234567890", "1"),
    ]
    expected_prices |= dict.fromkeys(
        [
            *malformed_inputs,
            ("1", "00"),
            ("1", "1.0"),
            ("1", "-1"),
            (None, "1"),
            ("1", None),
        ]
    )
    orders = make_df(
        spark, "total string, quantity string", list(expected_prices)
    ).coalesce(1)
    actual = rows_of(orders.select(shop_rules.unit_price("total", "quantity")))
    assert actual == [(price and Decimal(price),) for price in expected_prices.values()]


def test_priced_orders_are_deduplicated_and_written_for_each_school_with_an_order_export(
    spark, tmp_path
):
    files = [
        (
            "a/Orders_1.csv",
            1,
            None,
            "Order Number,Buyer Email,Quantity,Total Amount\n1,a@x.example,2,5\n2,NA,1,1\n",
        ),
        (
            "a/Orders_2.csv",
            1,
            None,
            "Total Amount,Quantity,Buyer Email,Order Number\n5,2,a@x.example,1\nx,1, ,3\n",
        ),
        ("b/Orders.csv", 2, None, ""),
    ]
    result_df = shop.csv_user_functions(
        spark, write_tables(tmp_path, export_files=files), str(tmp_path / "out")
    )
    expected = [
        (1, "1", "a@x.example", None, "2", "5", Decimal("2.50")),
        (1, "3", " ", None, "1", "x", None),
    ]
    assert to_multiset(result_df) == to_multiset(expected)
    assert read_csv_file(tmp_path / "out" / "2" / "priced_orders.csv") == [
        result_df.columns[1:]
    ]


def test_table_function_preserves_passthrough_columns(spark):
    barcode = 2**53 + 1
    df = make_df(
        spark, "barcode bigint, tags string", [(barcode, "a b"), (None, "c"), (7, None)]
    ).coalesce(1)
    step = expand_rows(
        lambda tags: tags.dropna().str.split().explode().to_frame("tag"),
        "tag string",
        "tags",
    )
    assert to_multiset(step(df)) == to_multiset(
        [(barcode, "a b", "a"), (barcode, "a b", "b"), (None, "c", "c")]
    )
    assert rows_of(step(df.where("barcode = 7"))) == []
