"""Tests for reading and writing CSV files. The malformed lines are synthetic test data."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import messy
from tests.support import to_multiset, frame, read_csv, write_files, write_tables
from tieout import schemas
from tieout.functions.csv_fields import field_text, split_fields
from tieout.plans.importing import import_bank_files, import_system_files
from tieout.queries.intake import import_file_log
from tieout.sources.books import Books
from tieout.sources.csv_in import (
    BANK_LAYOUT,
    SYSTEM_LAYOUT,
    Delivery,
    select_valid_rows,
    parse_lines,
)
from tieout.sources.csv_out import ReportNames, publish_csv
from tieout.sources.paths import SharedPath
from tieout.streaming.imports import SystemFileImport


def make_lines_df(spark, lines):
    return frame(
        spark,
        [("1.csv", line_no, line) for line_no, line in enumerate(lines, 2)],
        schemas.CSV_LINES,
    )


@pytest.mark.parametrize(
    ("layout", "bad"),
    [(SYSTEM_LAYOUT, messy.BAD_SYSTEM_LINES), (BANK_LAYOUT, messy.BAD_BANK_LINES)],
)
def test_malformed_line_reports_first_validation_error(spark, layout, bad):
    parsed_df = parse_lines(make_lines_df(spark, bad), layout)
    assert to_multiset(parsed_df.select("line", "reason")) == to_multiset(bad.items())


def test_parses_valid_system_fields(spark):
    expected_by_line = {
        '"a,""b""",+1.005,"",': ('a,"b"', Decimal("1.01"), "", None),
        '"",-1.005,,': ("", Decimal("-1.01"), None, None),
        " a ,0009999999999.994, x ,": (" a ", Decimal("9999999999.99"), " x ", None),
        f"long,{'0' * 50}1.{'4' * 60},,": ("long", Decimal("1.44"), None, None),
        'b,"7",,"2025-03-09 02:30:00.5"': (
            "b",
            7,
            None,
            datetime(2025, 3, 9, 2, 30, 0, 500000),
        ),
        '"' + '""' * 50_000 + '",,,': ('"' * 50_000, None, None, None),
    }
    valid_df = select_valid_rows(
        parse_lines(make_lines_df(spark, expected_by_line), SYSTEM_LAYOUT)
    )
    assert to_multiset(valid_df.select(*SYSTEM_LAYOUT.columns)) == to_multiset(
        expected_by_line.values()
    )


def reference_parse_fields(line):
    """Parse a CSV line character by character and return its fields, or None if it is malformed."""
    fields, state = [None], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, None], "start"
        elif char == '"' and state == "start":
            fields[-1], state = "", "quoted"
        elif char == '"' and state == "quoted":
            state = "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] = (fields[-1] or "") + char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('",é ', repeat=length)
    ]
    fields_col = F.transform(split_fields(F.col("line")), field_text)
    split_df = make_lines_df(spark, lines).select("line", fields_col)
    assert dict(split_df.collect()) == {
        line: reference_parse_fields(line) for line in lines
    }


def test_derives_type_from_amount_sign_and_bank_from_filename(spark, tmp_path):
    files = {
        "Kølvanne_1_b.csv": ["007,-0.005,2025/03/04", "7,-0.004,2025-03-04"],
        "my bank+%20[1].csv": ["null,,"],
    }
    books = Books(spark, tmp_path / "books")
    import_bank_files(
        books, Delivery(spark, write_files(tmp_path / "in {1}", files)), "9.csv"
    )
    assert to_multiset(books.bank) == to_multiset(
        [
            ("007", Decimal("0.01"), "DEBIT", "KØLVANNE", date(2025, 3, 4), "9.csv"),
            ("7", 0, "CREDIT", "KØLVANNE", date(2025, 3, 4), "9.csv"),
            ("null", None, "CREDIT", "MY BANK+%20[1].CSV", None, "9.csv"),
        ]
    )


def test_preserves_line_numbers_across_input_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    line_counts = {"1.csv": 900, "2.csv": 1, "3.csv": 300}
    line_numbers = {name: range(2, count + 1) for name, count in line_counts.items()}
    write_files(
        tmp_path,
        {
            name: [f"{name}/{n},1,," for n in numbers]
            for name, numbers in line_numbers.items()
        },
    )
    parsed_df = Delivery(session, tmp_path).lines(SYSTEM_LAYOUT).rows
    expected = [
        (name, n, f"{name}/{n}")
        for name, numbers in line_numbers.items()
        for n in numbers
    ]
    assert to_multiset(parsed_df.select("filename", "line_no", "trxid")) == to_multiset(
        expected
    )


def test_handles_line_endings_encodings_part_files_and_extensions(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b"header\r\na,1,X,\r\n\r\nb,2,Y,")
    (tmp_path / "2.csv").mkdir()
    (tmp_path / "2.csv" / "part-9").write_text("header\nc,3,,\n")
    (tmp_path / "2.csv" / "part-10").write_bytes(b"header\nd,4,,\nlatin-\xe9,5,,\n")
    (tmp_path / "3.csv").touch()
    write_files(tmp_path, {"4.csv.tmp": ["e,5,,"], "5.CSV": ["f,6,,"]})
    parsed_df = Delivery(spark, tmp_path).lines(SYSTEM_LAYOUT).rows
    assert to_multiset(
        parsed_df.select("filename", "line_no", "trxid", "reason")
    ) == to_multiset(
        [
            ("1.csv", 2, "a", None),
            ("1.csv", 3, None, "fields"),
            ("1.csv", 4, "b", None),
            ("2.csv", 2, "c", None),
            ("2.csv", 3, "d", None),
            ("2.csv", 4, None, "fields"),
        ]
    )


def test_batch_stream_and_import_log_agree_on_filenames_spark_would_skip(
    spark, tmp_path
):
    filenames = [
        "1.csv",
        "_2.csv",
        ".2.csv",
        "b_10:00.csv",
        "%5F2.csv",
        "_%41+.csv",
        "part-1.csv",
    ]
    files = {name: [f"{name},1,,", "shared,2,,"] for name in filenames} | {
        "_bad.csv": ["lost,1,,", ""]
    }
    folder = tmp_path / "in"
    write_files(folder, files)
    write_files(folder / "_parts.csv", {"part-0.csv": ["_parts.csv,1,,"]})
    files["_parts.csv"] = ["_parts.csv,1,,"]
    expected = [(name, name) for name in [*filenames, "_parts.csv"]] + [
        ("shared", "%5F2.csv")
    ]

    batch_books = Books(spark, tmp_path / "batch")
    stream_books = Books(spark, tmp_path / "stream")
    import_system_files(batch_books, Delivery(spark, folder))
    SystemFileImport(stream_books, SharedPath(spark, folder)).catch_up()
    for books in (batch_books, stream_books):
        assert to_multiset(books.system.select("trxid", "filename")) == to_multiset(
            expected
        )
        assert books.rejected_files.collect() == [
            ("system", "_bad.csv", 1, 3, "fields")
        ]

    lines = [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(["h", *files[name]], 1)
    ]
    log_df = import_file_log(spark, write_tables(tmp_path, {"system_csv_lines": lines}))
    insert_counts_df = log_df.filter("inserted > 0").select("filename", "inserted")
    assert to_multiset(insert_counts_df) == to_multiset(
        batch_books.system.groupBy("filename").count()
    )


def test_delivery_accepts_single_csv_files_and_rejects_duplicate_names(spark, tmp_path):
    first_folder = write_files(
        tmp_path / "here", {"1.csv": ["a,1,,"], "2.csv": ["b,1,,"], "3.txt": []}
    )
    second_folder = write_files(tmp_path / "there", {"1.csv": ["c,1,,"]})
    parsed_df = (
        Delivery(spark, f"{first_folder}/2.csv", second_folder)
        .lines(SYSTEM_LAYOUT)
        .rows
    )
    assert to_multiset(parsed_df.select("filename", "trxid")) == to_multiset(
        [("1.csv", "c"), ("2.csv", "b")]
    )
    with pytest.raises(ValueError, match="two delivered files are called 1.csv"):
        Delivery(spark, first_folder, second_folder)
    with pytest.raises(ValueError, match="neither a folder nor"):
        Delivery(spark, f"{first_folder}/3.txt")


def test_report_keeps_name_and_sort_order_across_part_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.files.maxRecordsPerFile", 20)
    rows = [(n * 37 % 400, "A/B") for n in range(400)] + [
        (None, "A/B"),
        (1, "_C"),
        (2, "_c"),
    ]
    df = frame(session, rows, "n int, bank string")
    report_names = ReportNames("list")
    folder = SharedPath(session, tmp_path)
    published_df = publish_csv(
        df, folder, df.columns, report_names, order=["n"], per="bank", groups=["D"]
    )
    assert to_multiset(published_df) == to_multiset(rows)
    multipart_report = tmp_path / "list_a%2Fb.csv"
    assert len(list(multipart_report.glob("part-*"))) > 8
    assert [row["n"] for row in read_csv(multipart_report)] == [
        *map(str, range(400)),
        "",
    ]
    assert read_csv(tmp_path / "list_%5Fc.csv") == [{"n": "1", "bank": "_C"}]
    assert read_csv(tmp_path / "list_%5Fc~2.csv") == [{"n": "2", "bank": "_c"}]
    assert [part.read_text() for part in tmp_path.glob("list_d.csv/part-*")] == [
        "n,bank\n"
    ]


def test_publish_supersedes_only_its_own_previous_output(spark, tmp_path):
    write_files(
        tmp_path,
        {"list_a.csv": ["old"], "list_ab.csv": ["other"], "notes.csv": ["mine"]},
    )
    df = frame(spark, [(1, "A")], "n int, bank string")
    publish_csv(
        df, SharedPath(spark, tmp_path), ["n"], ReportNames("list", "A"), per="bank"
    )
    assert {path.name: read_csv(path) for path in tmp_path.glob("*.csv")} == {
        "list_a.csv": [{"n": "1"}],
        "list_ab.csv": [{"header": "other"}],
        "notes.csv": [{"header": "mine"}],
    }
    assert read_csv(*tmp_path.glob("_superseded/*/list_a.csv")) == [{"header": "old"}]
