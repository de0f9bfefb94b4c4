"""Tests for file readers and the round trip between archived lines and landed files. All data is synthetic."""

from decimal import Decimal
from pathlib import Path

import pytest

from cartlake.schemas import FILE_LINES
from cartlake.sources.archive import archive_lines, lay_out
from cartlake.sources.feeds import CATALOG_CSV, EVENT_CSV
from cartlake.sources.files import list_files, source_file
from cartlake.sources.folders import MAX_DIRECT_FOOTERS, Folder, Journal
from cartlake.sources.portions import split_files_in_half, split_by_range
from tests.builders import create_df, number_lines, payload, write_lines
from tests.compare import assert_rows, collect_rows


def test_csv_is_read_by_position_and_keeps_malformed_rows(spark, tmp_path):
    lines = [
        "",
        "any,other,header",
        "a,Pão,c,1.005",
        'b,"x, y",,"1,5"',
        " ",
        "c,x,c,abc",
        "d",
        "e,x,c,2,extra",
    ]
    assert collect_rows(
        CATALOG_CSV.read(spark.read, write_lines(tmp_path / "catalog.csv", lines))
    ) == [
        ("a", "Pão", "c", Decimal("1.01")),
        ("b", "x, y", None, Decimal("15.00")),
        ("c", "x", "c", None),
        ("d", None, None, None),
        ("e", "x", "c", Decimal("2.00")),
    ]


@pytest.mark.parametrize("separators", [21_000, 1_200_000])
def test_line_with_too_many_fields_does_not_fail_load(spark, tmp_path, separators):
    folder = write_lines(
        tmp_path / "1.csv", ["header", "1;a" + ";" * separators, "#2;b"]
    )
    assert_rows(
        EVENT_CSV.read(spark.read, folder),
        [("1", "a", None, None, None), ("#2", "b", None, None, None)],
    )


@pytest.mark.parametrize("guarded", [False, True])
def test_csv_parses_quote_backslash_and_price_edge_cases(spark, tmp_path, guarded):
    lines = ['"a""b","b""","a\\"b\\\\",1e3', ' c ,"",",","1,5"', '"unclosed,d']
    expected = [
        ('"a""b"', 'b""', 'a"b\\', 1000),
        (" c ", None, ",", 15),
        ("unclosed,d", None, None, None),
    ]
    folder = write_lines(tmp_path / "1.csv", [" ", "header", *lines])
    assert_rows(CATALOG_CSV.read(spark.read, folder, guarded=guarded), expected)


def test_only_rfc4180_quoting_preserves_semicolon_in_payload(spark, tmp_path):
    folder = write_lines(
        tmp_path / "events.csv", [EVENT_CSV.header, f"1;u;t;now;{payload(os='a;b')}"]
    )
    assert EVENT_CSV.read(spark.read, folder).first().payload == '"{""os"": ""a'
    assert (
        EVENT_CSV.read(spark.read, folder, "rfc4180").first().payload == '{"os": "a;b"}'
    )
    with pytest.raises(ValueError, match="quoting"):
        EVENT_CSV.read(spark.read, folder, "excel")


def test_lines_round_trip_across_chunks_and_input_splits(spark, tmp_path, configure):
    names = ["plain.log", "_a b+c%41.log", "ção/[1]=x.log"]
    lines = [
        line
        for name in names
        for line in number_lines(
            name, [" " * (n % 3) + "é" * (n % 7) for n in range(120)]
        )
    ]
    folder = str(tmp_path / "landing")
    lay_out(create_df(spark, reversed(lines), FILE_LINES), folder, lines_per_piece=50)
    configure({"spark.sql.files.maxPartitionBytes": "150"})
    assert_rows(archive_lines(spark, folder), lines)
    assert_rows(
        list_files(spark.read, folder).groupBy("file_name").count(),
        [(name, 3) for name in names],
    )


def test_chunked_csv_drops_header_and_keeps_all_data_rows(spark, tmp_path):
    event_ids = [f"id{i}" for i in range(10)]
    lines = number_lines(
        "big.csv",
        [
            "",
            " ",
            "",
            "",
            "the header",
            *event_ids[:4],
            "",
            "",
            "",
            "",
            "",
            *event_ids[4:],
        ],
    )
    folder = str(tmp_path / "landing")
    lay_out(
        create_df(spark, lines, FILE_LINES), folder, EVENT_CSV.header, lines_per_piece=3
    )
    assert len(list(Path(folder).rglob("*.txt"))) == 7
    assert_rows(
        EVENT_CSV.read(spark.read, folder).select("event_id", source_file()),
        [(event_id, "big.csv") for event_id in event_ids],
    )


def test_source_file_returns_name_of_unchunked_file(spark, tmp_path):
    folder = write_lines(tmp_path / "day 1" / "évents 10%.csv", ["header", "row"])
    assert_rows(
        EVENT_CSV.read(spark.read, folder).select(source_file()), [("évents 10%.csv",)]
    )


@pytest.mark.parametrize("values", [list(range(90)), [5] * 30, [1, 2], []])
def test_range_splits_are_ordered_and_contain_each_row_once(spark, values):
    splits = split_by_range(
        create_df(spark, [(value,) for value in values], "value int"), "value"
    )
    assert [
        value for split_df in splits for (value,) in sorted(collect_rows(split_df))
    ] == values


def test_split_files_in_half_puts_extra_file_in_first_half(spark):
    lines_df = create_df(spark, [(name, 1, "x") for name in "bAcad"], FILE_LINES)
    assert [
        sorted(row[0] for row in collect_rows(half))
        for half in split_files_in_half(lines_df)
    ] == [["A", "a", "b"], ["c", "d"]]


@pytest.mark.parametrize("files", [2, MAX_DIRECT_FOOTERS + 1])
def test_counts_rows_from_few_or_many_parquet_footers(spark, tmp_path, files):
    spark.range(100, numPartitions=files).write.parquet(str(tmp_path / "rows"))
    folder = Folder(spark, str(tmp_path))
    assert (folder.parquet_rows("rows"), folder.parquet_rows("missing")) == (100, 0)


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("notes/first.json", "ô")
    with pytest.raises(FileExistsError):
        folder.create_text("notes/first.json", "other")
    assert (folder.read_text("notes/first.json"), folder.find("notes/*.json")) == (
        "ô",
        ["notes/first.json"],
    )


def test_journal_count_includes_entries_from_other_writers(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    reader = Journal(folder, "log")
    for index in range(20):
        assert reader.count() == Journal(folder, "log").count() == index
        Journal(folder, "log").add(index, str(index))
    assert reader.read(13) == "13"
