"""Tests for reading, merging and querying directories of CSV files."""

import csv
import io
import random
import re
from bisect import bisect_left
from decimal import Context, Decimal
from fnmatch import fnmatchcase

import pytest
from pyspark.sql import functions as F

from rollbook.functions.csv_text import split_records
from rollbook.functions.numbers import numeric_sort_key, normalize_number
from rollbook.operators.merge import MergeSpec
from rollbook.plans.exports import shop
from rollbook.plans.exports.catalog import csv_table_catalog
from rollbook.plans.exports.merging import (
    COPY_COLUMNS,
    LOAN_COLUMNS,
    csv_merge_inner,
    csv_merge_typed,
    merge_csv_files,
)
from rollbook.plans.exports.querying import (
    TableOptions,
    query_csv_files,
    query_exports,
    find_referenced_tables,
)
from rollbook.sources.csv_exports import NULL_VALUES, NUMBER_COLUMNS, CsvExports
from rollbook.sources.folders import assemble_csv_records, read_lines
from rollbook.storage.workspace import materialize
from tests.support import (
    to_multiset,
    expected,
    make_df,
    read_notice_keys,
    read_csv_file,
    read_csv_parts,
    rows_of,
    read_table_rows,
    write_tables,
)


def write_files(directory, contents):
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return [str(directory / name) for name in contents]


def test_reading_in_splits_preserves_records(spark, tmp_path, configure):
    rng = random.Random(3)
    cells = [
        "plain",
        "",
        'a "quote"',
        "two\nlines",
        "gap\r\n\r\n\nhere",
        "long\n" * 90,
        "a,b",
    ]
    records = [
        ["n", "note", "more"],
        *([str(i), *rng.choices(cells, k=2)] for i in range(150)),
    ]
    with open(
        tmp_path / "big (1) [a+b].csv", "w", encoding="utf-8-sig", newline=""
    ) as file:
        csv.writer(file).writerows([[], *records[:70], [], *records[70:]])

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    exports = CsvExports.from_paths(spark, [str(tmp_path)], 7)
    actual_rows = rows_of(
        exports.records()
        .orderBy("record_no")
        .select("school_id", "header", "record_no", "cells")
    )
    assert (
        actual_rows
        == [
            (7, records[0], record_no, record)
            for record_no, record in enumerate(records)
        ][1:]
    )
    assert rows_of(exports.files.select("header")) == [(records[0],)]


def test_split_and_whole_file_reads_agree_on_unbalanced_quotes_and_mixed_line_endings(
    spark, tmp_path, configure
):
    rng = random.Random(4)
    tokens = ["a", "𠃣", " ", ",", ",", '"', '""', "\n", "\n", "\r\n", "\r"]
    contents = [
        rng.choice(["", "\ufeff"]) + "".join(rng.choices(tokens, k=rng.randint(0, 60)))
        for _ in range(60)
    ]
    contents += [
        'a,b\n12",x\n' + "1,2\n" * 20,
        "a\n\r",
        "a\nb\r",
        'a\n"open\n',
        'a\n"open\r\n\n',
    ]
    paths = write_files(tmp_path, {f"{i}.csv": text for i, text in enumerate(contents)})
    files = [(f"file:{path}", text) for path, text in zip(paths, contents)]
    whole_files_df = make_df(spark, "file_path string, file_text string", files)

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines_df = materialize(read_lines(spark, [str(tmp_path)]).repartition(2))
    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    assert to_multiset(assemble_csv_records(lines_df)) == to_multiset(
        whole_files_df.select("file_path", F.posexplode(split_records("file_text")))
    )


def test_typed_read_resolves_columns_by_name_and_widens_types_across_files(
    spark, tmp_path
):
    write_files(
        tmp_path,
        {
            "a.csv": "id,price,code,none\n1,2,x,\nNA,3,4,NULL\n",
            "b.csv": "price,id\n2.5,+07\n",
        },
    )
    typed_df = CsvExports.from_paths(spark, [str(tmp_path)]).typed_table()
    assert all(
        names == ["id", "price"]
        for (names,) in rows_of(typed_df.select(NUMBER_COLUMNS))
    )
    expected_rows = [
        ("1", "2", "x", None),
        (None, "3", "4", None),
        ("7", "2.5", None, None),
    ]
    assert to_multiset(typed_df.select("id", "price", "code", "none")) == to_multiset(
        expected_rows
    )


def plain(number: str) -> str:
    return format(Decimal(number).normalize(Context(prec=999)) or Decimal(0), "f")


def test_arbitrary_precision_numbers_are_normalized_and_sorted_numerically(spark):
    rng = random.Random(2)

    def random_digits():
        return "".join(rng.choices("00019", k=rng.choice([1, 2, 3, 11, 45])))

    values = [
        rng.choice(["", "+", "-"])
        + random_digits()
        + rng.choice(["", "." + random_digits()])
        for _ in range(2000)
    ]
    numbers_df = make_df(spark, "text string", [(value,) for value in values])
    normalized_df = numbers_df.select(normalize_number(F.col("text")).alias("plain"))
    actual_values = [
        value
        for (value,) in rows_of(normalized_df.orderBy(numeric_sort_key(F.col("plain"))))
    ]
    assert actual_values == [plain(value) for value in sorted(values, key=Decimal)]


def test_merge_preserves_id_precision_and_avoids_scientific_notation(spark, tmp_path):
    contents = {
        "left.csv": "id,amount\n94001118992233445566,12345678.50\n94001118992233445567,0.00000010\n,9\n",
        "right.csv": "id,name\n094001118992233445566,a\n94001118992233445567.0,b\n0,c\n",
    }
    paths = write_files(tmp_path, contents)
    output_path = tmp_path / "out.csv"
    join_options = {
        "left_keys": ["id"],
        "right_keys": ["id"],
        "left_key_defaults": ["00"],
    }
    merge_csv_files(spark, *paths, str(output_path), **join_options, sort_by=["amount"])
    assert read_csv_file(output_path)[1:] == [
        ["94001118992233445567", "0.0000001", "b"],
        ["0", "9", "c"],
        ["94001118992233445566", "12345678.5", "a"],
    ]
    with pytest.raises(ValueError, match="numbers on one side"):
        merge_csv_files(
            spark, *paths, str(output_path), left_keys=["id"], right_keys=["name"]
        )


def typed_records(files, prefix, columns):
    """Parse one school's ``<prefix>*.csv`` files into records, casting numeric columns to ``Decimal``."""
    records = []
    for file in files:
        if fnmatchcase(file["file_path"].rsplit("/", 1)[-1], f"{prefix}*.csv"):
            buffer = io.StringIO(
                (file["file_text"] or "").removeprefix("\ufeff"), newline=""
            )
            header, *data_rows = list(filter(None, csv.reader(buffer))) or [[]]
            valid_rows = (
                dict(zip(header[::-1], cells[::-1]))
                for cells in data_rows
                if len(cells) == len(header)
            )
            cleaned_rows = (
                {name: cell for name, cell in row.items() if cell not in NULL_VALUES}
                for row in valid_rows
            )
            records += [[row.get(name) for name in columns] for row in cleaned_rows]
    numeric_flags = [
        all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", cell or "0") for cell in column)
        for column in zip(*records)
    ]
    return [
        [
            Decimal(cell) if cell and is_numeric else cell
            for cell, is_numeric in zip(row, numeric_flags)
        ]
        for row in records
    ]


def test_library_loans_match_reference_join_and_are_written_sorted(
    spark, sample_dir, tmp_path
):
    result_df = csv_merge_typed(spark, sample_dir, str(tmp_path))
    files = read_table_rows(sample_dir, "library_files")
    expected_rows = []
    rejected_schools = set()
    for school in {file["school_id"] for file in files}:
        school_files = [file for file in files if file["school_id"] == school]
        loans, copies = typed_records(
            school_files, "Loans", LOAN_COLUMNS
        ), typed_records(school_files, "Copies", COPY_COLUMNS)
        if {type(loan[1]) for loan in loans} | {type(copy[0]) for copy in copies} >= {
            str,
            Decimal,
        }:
            rejected_schools.add(school)
            continue
        matches_per_loan = (
            [copy for copy in copies if copy[0] == loan[1]] or [[None] * 5]
            for loan in loans
        )
        joined_rows = [
            loan + copy[1:]
            for loan, matches in zip(loans, matches_per_loan)
            for copy in matches
        ]
        sort_keys = [[(row[i] is None, row[i]) for i in (4, 1)] for row in joined_rows]
        ordered_keys = sorted(sort_keys)
        normalized_rows = [
            tuple(plain(cell) if isinstance(cell, Decimal) else cell for cell in row)
            for row in joined_rows
        ]
        ranks = {
            cells: bisect_left(ordered_keys, sort_key) + 1
            for cells, sort_key in zip(normalized_rows, sort_keys)
        }
        expected_rows += [(school, ranks[cells], *cells) for cells in normalized_rows]
        if joined_rows:
            written_rows = read_csv_file(tmp_path / str(school) / "loans.csv")[1:]
            written_ranks = [
                ranks[tuple(cell or None for cell in cells)] for cells in written_rows
            ]
            assert written_ranks == sorted(map(ranks.get, normalized_rows))
    assert expected_rows and to_multiset(result_df) == to_multiset(expected_rows)
    assert {
        school
        for school, reason, _ in read_notice_keys(spark, tmp_path)
        if reason == "key_types_clash"
    } == rejected_schools


MERGE_INPUTS = {
    "left.csv": "id,Last Name,note\n10,Lee,a\n9,,b\n,Kim,\n3,Ray,d\nragged\n",
    "right.csv": "note,id,sur.name\nw,10,Lee\nx,09,\ny,,Kim\n,10,Lee\n",
}
MERGE_KEYS = {"left_keys": ["Last Name", "id"], "right_keys": ["sur.name", "id"]}


def test_inner_merge_matches_null_and_numeric_keys_and_sorts_nulls_last(
    spark, tmp_path
):
    paths = write_files(tmp_path, MERGE_INPUTS)
    merge_csv_files(
        spark,
        *paths,
        str(tmp_path / "out.csv"),
        **MERGE_KEYS,
        how="inner",
        sort_by=["id", "note_y"],
    )
    assert read_csv_file(tmp_path / "out.csv") == [
        ["id", "Last Name", "note_x", "note_y", "sur.name"],
        ["9", "", "b", "x", ""],
        ["10", "Lee", "a", "w", "Lee"],
        ["10", "Lee", "a", "", "Lee"],
        ["", "Kim", "", "y", "Kim"],
    ]
    assert [
        subject.rsplit("/", 1)[1] for _, _, subject in read_notice_keys(spark, tmp_path)
    ] == ["left.csv#5"]


def test_left_merge_fills_defaults_only_before_join(spark, tmp_path):
    paths = write_files(tmp_path, MERGE_INPUTS)
    options = {"left_key_defaults": ["Unknown"], "default": "-", "as_text": True}
    assert to_multiset(
        merge_csv_files(spark, *paths, str(tmp_path / "out"), **MERGE_KEYS, **options)
    ) == to_multiset(
        [
            ("10", "Lee", "a", "w", "Lee"),
            ("10", "Lee", "a", "-", "Lee"),
            ("9", "Unknown", "b", None, None),
            ("-", "Kim", "-", "y", "Kim"),
            ("3", "Ray", "d", None, None),
        ]
    )


def test_merge_preserves_columns_with_blank_duplicate_or_special_names(spark, tmp_path):
    paths = write_files(
        tmp_path,
        {"l.csv": ",id,Note,Note,NOTE,a.`b`\n0,1,x,y,z,w\n", "r.csv": "ID,note\n1,v\n"},
    )
    merge_csv_files(
        spark,
        *paths,
        str(tmp_path / "out.csv"),
        left_keys=["id"],
        right_keys=["ID"],
        sort_by=["a.`b`"],
    )
    assert read_csv_file(tmp_path / "out.csv") == [
        ["Unnamed", "id_x", "Note_x", "Note.1", "NOTE_", "a.`b`", "ID_y", "note_y"],
        ["0", "1", "x", "y", "z", "w", "1", "v"],
    ]
    with pytest.raises(ValueError, match="no such key"):
        merge_csv_files(
            spark,
            *paths,
            str(tmp_path / "out.csv"),
            left_keys=["id"],
            right_keys=["code"],
        )


@pytest.mark.parametrize(
    "wrong",
    [
        {"right_keys": ["a", "b"]},
        {"left_key_defaults": ["x", "y"]},
        {"right_key_defaults": ["x", "y"]},
        {"how": "full"},
    ],
)
def test_invalid_merge_spec_is_rejected(wrong):
    with pytest.raises(ValueError):
        MergeSpec(**{"left_keys": ["a"], "right_keys": ["a"]} | wrong)


def test_merged_orders_and_payments_are_written_sorted(
    spark, messy_dir, tmp_path, many_tasks
):
    csv_merge_inner(spark, messy_dir, str(tmp_path / "merged"))
    expected_rows = sorted(
        row[:3] for row in rows_of(expected(messy_dir, "csv_merge_inner"))
    )
    written_rows = [record[:2] for record in read_csv_parts(tmp_path / "merged")[1:]]
    assert written_rows == [
        [str(school), order_number or ""] for school, _, order_number in expected_rows
    ]


SQL_INPUTS = {
    "Orders_11-12-2023-225308.csv": "Order No,Item\n1,pen\n1,pen\n2,ink\n2,ink\n",
    "Orders_12-12-2023-000000.csv": "Item,Order No,Note\npad,3,\npen,4,{gift}\npen,4,{gift}\n",
    "q1_prices_2023.csv": "Item,Price\npen,2\nink,5\n",
}


@pytest.mark.parametrize(
    ("options", "numbers"),
    [
        ({"dedupe": "none"}, "1122344"),
        ({}, "12344"),
        ({"dedupe": "each"}, "1234"),
        ({"skip_records": 1}, "244"),
    ],
)
def test_dedupe_and_skip_records_options(spark, tmp_path, options, numbers):
    files = write_files(tmp_path, SQL_INPUTS)
    result_df = query_csv_files(
        spark,
        str(tmp_path / "out"),
        files=files,
        sql="SELECT OrderNo FROM Orders ORDER BY 1",
        **options,
    )
    assert "".join(order_number for (order_number,) in result_df.collect()) == numbers


@pytest.mark.parametrize(
    ("sql", "wanted"),
    [
        (
            "select orderno from ORDERS where Note = '' or Note = '{gift}' order by 1 desc; -- all",
            ["orderno", "4", "4", "3"],
        ),
        (
            "SELECT sum(int(Price)) AS due FROM Orders JOIN q1_prices USING (Item);\n",
            ["due", "11"],
        ),
        (
            "SELECT Item, count(*) n FROM Orders GROUP BY 1 HAVING n > 1",
            ["Item,n", "pen,3"],
        ),
        (
            "WITH old AS (SELECT * FROM Orders WHERE Note IS NULL) SELECT Item, Item FROM old ORDER BY 1 LIMIT 1",
            ["Item,Item", "ink,ink"],
        ),
        (
            "SELECT rank() OVER (PARTITION BY Item ORDER BY OrderNo) r FROM Orders ORDER BY r",
            ["r", *"11122"],
        ),
        ("SELECT Item FROM Orders EXCEPT SELECT Item FROM q1_prices", ["Item", "pad"]),
    ],
)
def test_user_sql(spark, tmp_path, sql, wanted):
    query_csv_files(
        spark,
        str(tmp_path / "out" / "result.csv"),
        files=write_files(tmp_path, SQL_INPUTS),
        sql=sql,
    )
    assert (tmp_path / "out" / "result.csv").read_text().splitlines() == wanted


def test_table_names_differing_only_in_case_are_distinct(spark, tmp_path):
    files = write_files(tmp_path, SQL_INPUTS | {"orders.csv": "Item\nstray\n"})
    for name, row_count in {"Orders": 5, "orders": 1}.items():
        assert (
            query_csv_files(
                spark, str(tmp_path / str(row_count)), files=files, sql=f"TABLE {name}"
            ).count()
            == row_count
        )


def write_export_folder(tmp_path, *files):
    """Write an ``export_files`` table from (school ID, file name, text) tuples and return the data directory."""
    rows = [
        (f"drop/{school}/{name}", school, None, text) for school, name, text in files
    ]
    return write_tables(tmp_path, export_files=rows)


SHOP_FILES = (
    (
        1,
        "Orders_1.csv",
        "Order Number,Product Name,Total Amount\nA,pen,2.50\nB,pen,3\nC,ink,9\nD,ink,x\n,ink,1\n",
    ),
    (
        1,
        "Orders_2.csv",
        "Total Amount,Order Number,Product Name\n4,B,pen\n3.25,E,pad\n3.25,F,pad\n",
    ),
    (
        1,
        "Payments_1.csv",
        "Payment Number,Order Number,Amount\n1,A,2.50\n2,B,2\n2,B,2\n3,E,4\n4,F,3.25\n",
    ),
    (2, "Payments_1.csv", "Payment Number,Order Number,Amount\n9,C,9\n"),
    (2, "orders.csv", "Order Number,Product Name,Total Amount\nX,stray,1\nY,stray,1\n"),
    (2, "payments.csv", "something,else\n1,2\n"),
)


def test_alias_does_not_resolve_shop_table_to_unrelated_file(spark, tmp_path):
    data_dir = write_export_folder(tmp_path, *SHOP_FILES)
    assert sorted(rows_of(shop.csv_sql_top_products(spark, data_dir))) == [
        (1, 1, "pad", 2, 6.5),
        (1, 2, "pen", 2, 6.5),
    ]
    assert sorted(rows_of(shop.csv_sql_unpaid_orders(spark, data_dir))) == [
        (1, "B", 4, 2, 2, 1),
        (1, "C", 9, 0, 9, 0),
    ]


def test_find_referenced_tables_considers_only_relations(spark):
    sql = """WITH orders AS (SELECT 'payments' AS prices FROM Orders) -- FROM loans
        SELECT * FROM orders WHERE EXISTS (SELECT 1 FROM `Payments` /* copies */)"""
    assert find_referenced_tables(spark, sql) == {
        "orders": "Orders",
        "payments": "Payments",
    }
    with pytest.raises(ValueError, match="two ways"):
        find_referenced_tables(spark, "TABLE Orders UNION TABLE orders")


def test_column_limit_rejects_only_queries_that_need_all_columns(spark, tmp_path):
    wide_file = (2, "Orders.csv", ",".join(f"junk{i}" for i in range(50)))
    exports = CsvExports.read(
        spark, write_export_folder(tmp_path, *SHOP_FILES, wide_file)
    )

    def run_query(sql):
        return rows_of(
            query_exports(
                exports, sql, str(tmp_path / "out.csv"), TableOptions(max_columns=10)
            )
        )

    assert run_query(
        "SELECT count(*) * 2 FROM (SELECT * FROM Orders) WHERE productname = 'pen'"
    ) == [(6,)]
    for sql in (
        "SELECT * FROM Orders",
        "SELECT count(*) FROM (SELECT DISTINCT * FROM Orders)",
    ):
        with pytest.raises(ValueError, match="over 10 different headings"):
            run_query(sql)


def test_user_sql_does_not_modify_session_catalog(spark, tmp_path):
    files = write_files(tmp_path, SQL_INPUTS)
    spark.range(99).createTempView("orders")
    assert (
        query_csv_files(
            spark, str(tmp_path / "a"), files=files, sql="SELECT * FROM Orders"
        ).count()
        == 5
    )
    with pytest.raises(ValueError, match="PARSE_SYNTAX_ERROR"):
        query_csv_files(spark, str(tmp_path / "b"), files=files, sql="DROP VIEW orders")
    assert spark.table("orders").count() == 99 and spark.catalog.dropTempView("orders")


def test_catalog_reports_files_without_table_name(spark, messy_dir, tmp_path):
    csv_table_catalog(spark, messy_dir, str(tmp_path))
    assert read_notice_keys(spark, tmp_path) == {
        (1, "no_table_name", "drop/1/2025_rooms.csv")
    }
