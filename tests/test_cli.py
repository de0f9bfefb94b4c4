"""End-to-end CLI tests, from file ingestion to a scored table. The input files are synthetic."""

import pytest

from cartlake.cli import main
from cartlake.schemas import ELECTRONICS, PRODUCT_UPDATES, PURCHASE, RAW_EVENTS, VIEW
from cartlake.sources.feeds import CATALOG_CSV, EVENT_CSV
from tests.builders import (
    create_df,
    payload,
    make_product,
    make_raw_event,
    update,
    write_lines,
)


@pytest.fixture
def run(spark, tmp_path, capsys, configure):
    """Provide a CLI runner that returns the printed table as row dicts, or stderr for an expected failure."""
    configure({"spark.sql.session.timeZone": "UTC"})

    def run_command(*args, status=0):
        assert (
            main(["--lake", str(tmp_path / "lake"), "--prefix", "cli_", *args])
            == status
        )
        captured = capsys.readouterr()
        cells = [
            [cell.strip() for cell in line.split("|")[1:-1]]
            for line in captured.out.splitlines()
            if "|" in line
        ]
        return (
            [dict(zip(cells[0], row, strict=True)) for row in cells[1:]]
            if status == 0
            else captured.err
        )

    return run_command


@pytest.fixture
def catalog(tmp_path):
    return write_lines(
        tmp_path / "catalog" / "1.csv",
        [CATALOG_CSV.header, f"tv,Televisão,{ELECTRONICS},10"],
    )


def test_pipeline_runs_from_ingestion_to_scoring(run, tmp_path, catalog):
    lines = [
        f"{index};user{index};{PURCHASE if index < 50 else VIEW};2025-01-10;{payload(product_id='tv', age=index)}"
        for index in range(100)
    ]
    events_dir = write_lines(
        tmp_path / "events" / "1.csv", [EVENT_CSV.header, *lines, lines[0], "short"]
    )
    assert run("audit", "events", events_dir)[0]["short_lines"] == "1"
    assert [table["row_count"] for table in run("refresh", events_dir, catalog)] == [
        "102",
        "1",
        "101",
        "100",
    ]
    assert run("reconcile")[0]["no_product_rows"] == "1"
    stored_rows = run(
        "sql",
        "SELECT sum(price) AS total FROM cli_gold.gold_events",
        "--into",
        "gold.total",
    )
    assert stored_rows == [{"total": "1000.00"}]
    assert run("profile", "gold.total", "--exact")[0]["p50"] == "1000.0"
    assert all(float(split["auc"]) > 0.9 for split in run("train"))
    assert len(run("score", "gold.gold_events")) == 100
    assert (
        run("report", "top-products", "--into", "gold.best")[0]["revenue"] == "500.00"
    )
    app_dir = write_lines(tmp_path / "app" / "1.json", ['{"payload": {"age": 3}}'])
    assert {
        "table": "gold.app_event_scores",
        "version_no": "1",
        "row_count": "1",
    } in run("watch", "app", app_dir)


def test_recovers_from_bad_overwrite(run, catalog):
    table_name = "bronze.product_dimension"
    run("load", "products", catalog)
    run(
        "sql",
        f"SELECT product_id, product_name, category, 0 AS price FROM cli_{table_name}",
        "--into",
        table_name,
    )
    assert run("describe", table_name)[-1]["data_type"] == "int"
    assert run("diff", table_name, "0", "1", "product_id")[0]["price_changed"] == "true"
    assert [version["restore_target"] for version in run("heal")] == ["true", "false"]
    assert (
        run("show", table_name)[0]["price"],
        run("show", table_name, "--version", "1")[0]["price"],
    ) == ("10.00", "0")
    assert "has versions 0 to 2, not 9" in run("restore", table_name, "9", status=1)
    assert [commit["operation"] for commit in run("history", table_name)] == [
        "restore",
        "replace",
        "replace",
    ]


def test_incremental_commands_keep_layers_up_to_date(spark, run, tmp_path, catalog):
    raw_dir = str(tmp_path / "raw")
    updates_dir = str(tmp_path / "changes")
    run("load", "products", catalog)
    create_df(spark, [make_raw_event("a")], RAW_EVENTS).write.parquet(raw_dir)
    assert run("catch-up", raw_dir)[0]["row_count"] == "1"
    create_df(spark, [make_raw_event("b")], RAW_EVENTS).write.mode("append").parquet(
        raw_dir
    )
    row_counts = {
        table["table"]: table["row_count"]
        for table in run("stream", raw_dir, "layers", "monitor")
    }
    assert (row_counts["gold.gold_events"], row_counts["gold.feed_health"]) == (
        "2",
        "1",
    )
    create_df(
        spark, [update(1, 1, None, make_product("tv", "20"))], PRODUCT_UPDATES
    ).write.parquet(updates_dir)
    run("merge", updates_dir)
    run("compact", "gold.gold_events")
    assert [row["price"] for row in run("show", "gold.gold_events")] == [
        "20.00",
        "20.00",
    ]


def test_full_and_incremental_loads_match_with_portuguese_payload_keys(
    spark, run, tmp_path, catalog
):
    def make_payload(age):
        return payload(id_produto="tv", idade=age)

    def write_events_csv(file_name, *ages):
        lines = [
            f"{age};ana;{VIEW};2025-01-10 12:00:00;{make_payload(age)}" for age in ages
        ]
        return write_lines(tmp_path / "events" / file_name, [EVENT_CSV.header, *lines])

    def append_raw_events(*ages):
        events_df = create_df(
            spark,
            [make_raw_event(str(age), text=make_payload(age)) for age in ages],
            RAW_EVENTS,
        )
        events_df.write.mode("append").parquet(str(tmp_path / "raw"))
        return str(tmp_path / "raw")

    run(
        "refresh",
        write_events_csv("first 100%.csv", 1, 2),
        catalog,
        "--keys",
        "portuguese",
    )
    assert (
        run("load", "events", write_events_csv("second.csv", 3))[0]["row_count"] == "3"
    )
    assert run("catch-up")[0]["row_count"] == "3"
    assert (
        run("watch", "events", write_events_csv("third.csv", 4))[0]["row_count"] == "4"
    )
    assert run("load", "events", write_events_csv("empty.csv"))[0]["row_count"] == "4"
    run("catch-up", append_raw_events(2, 3))
    run("stream", append_raw_events(1, 4), "layers", "funnel")
    assert run("show", "gold.hourly_funnel")[0]["event_count"] == "4"
    assert run("report", "field-quality")[0]["valid_rows"] == "4"
    incremental_rows = sorted(run("show", "gold.gold_events"), key=str)
    run("refresh", str(tmp_path / "events"), catalog)
    assert incremental_rows == sorted(run("show", "gold.gold_events"), key=str)
    assert [row["age"] for row in incremental_rows] == ["1", "2", "3", "4"]


def test_imports_arbitrary_csv_and_supports_time_travel_sql(run, tmp_path):
    for height in ("1.5", "2.5"):
        csv_dir = write_lines(
            tmp_path / "plants" / "1.csv", ["name|height", f"fern|{height}"]
        )
        run(
            "import",
            csv_dir,
            "default.plants",
            "name string, height double",
            "--sep",
            "|",
        )
    assert run("tables") == [
        {"table": "default.plants", "version_no": "1", "row_count": "1"}
    ]
    query = "SELECT b.height - a.height AS growth FROM IDENTIFIER(:first) a JOIN cli_default.plants b USING (name)"
    assert run("sql", query, "--at", "first", "default.plants", "0") == [
        {"growth": "1.0"}
    ]


def test_missing_directory_reports_single_line_error(run, tmp_path, catalog):
    assert (
        run("refresh", str(tmp_path / "nowhere"), catalog, status=1)
        .strip()
        .splitlines()[-1]
        .startswith("cartlake:")
    )


def test_withdrawing_files_and_delisting_products_removes_gold_rows(
    run, tmp_path, catalog
):
    def write_events_csv(file_name):
        line = f"{file_name};ana;{PURCHASE};2025-01-10;{payload(product_id='tv')}"
        return write_lines(tmp_path / "events" / file_name, [EVENT_CSV.header, line])

    def get_gold_row_count(tables):
        return {table["table"]: table["row_count"] for table in tables}[
            "gold.gold_events"
        ]

    run("refresh", write_events_csv("good.csv"), catalog)
    assert (
        get_gold_row_count(run("watch", "layers", write_events_csv("bad.csv"))) == "2"
    )
    assert "landed_at is missing" in run("withdraw", "days", "2025-01-10", status=1)
    assert get_gold_row_count(run("withdraw", "files", "bad.csv")) == "1"
    assert run("backtest", "2025-02-01")[0]["row_count"] == "1"
    run(
        "delist",
        write_lines(
            tmp_path / "export" / "1.csv", [CATALOG_CSV.header, "radio,Rádio,Casa,5"]
        ),
    )
    assert get_gold_row_count(run("tables")) == "0"
    assert (
        len(
            run(
                "export",
                "bronze.product_dimension",
                str(tmp_path / "saved"),
                "--version",
                "0",
            )
        )
        == 4
    )
    assert run("import", str(tmp_path / "saved"), "default.saved", "id string") == [
        {"id": "tv"}
    ]
