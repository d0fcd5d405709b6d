"""Tests for the command-line interface."""

import json

import pytest

from tests.samples import (
    make_csv_text,
    make_feed_body,
    create_input_df,
    write_landing_file,
    line,
)
from tillbook.cli import main
from tillbook.sources.tables import read_table_or_source


@pytest.fixture
def run(spark, store, capsys):
    """Run a command against the test store and return its exit code and parsed JSON lines."""

    def run_command(*args) -> tuple[int, list[dict]]:
        exit_code = main([*map(str, args), "--store", store.root])
        return exit_code, [
            json.loads(text) for text in capsys.readouterr().out.splitlines()
        ]

    return run_command


def success(**report):
    return 0, [{"status": "success", **report}]


def test_refresh_then_stream_then_read_section(run, folder, tmp_path):
    (folder / "export.csv").write_text(make_csv_text([line(quantity=3)]))
    assert run("refresh", folder) == success(outcome="published")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    write_landing_file(landing_dir, [line(quantity=3), line(quantity=4)])
    assert run("stream", landing_dir) == success(job="refresh")
    expected_row = {"position": 1, "year": 2023, "month": 1, "monthly_revenue": 7}
    assert run("section", "monthly_trend") == (0, [expected_row])


def test_stream_csv_folder_then_merge_revisions_compact_and_export(
    spark, run, store, folder, tmp_path
):
    (folder / "export.csv").write_text(make_csv_text([line(quantity=3)]))
    assert run("stream", folder, "--job", "csv-folder", "--publish") == success(
        job="csv-folder"
    )
    assert run("section", "overall_summary") == (
        0,
        [{"position": 1, "total_revenue": 3}],
    )
    revisions = create_input_df(
        spark, "invoice_revisions", [line(revision_id=1, quantity=2)]
    )
    revisions.write.parquet(str(tmp_path / "revisions"))
    assert run("merge-revisions", tmp_path / "revisions") == success(
        outcome="published"
    )
    assert run("compact", 2023) == success(years=[2023])
    _, [report] = run("export")
    assert (
        read_table_or_source(spark, report["tables"][0])
        .first()
        .overall_summary.total_revenue
        == 2
    )


def test_fetch_load_and_clean_step_by_step(run, store, folder):
    (folder / "lines.json").write_text(make_feed_body([line(), line()]))
    urls_path = folder / "addresses.csv"
    base_url = folder.as_uri()
    urls_path.write_text(
        f"response_id,url\n1,{base_url}/lines.json\n2,{base_url}/gone\n"
    )
    options = ["--format", "csv", "--option", "header=true", "--schemes", "file"]
    assert run("fetch-feed", urls_path, *options) == success(addresses=2, failed=1)
    assert run("load-feed", f"{store.root}/answers", "--raw-format", "orc") == success(
        records=2
    )
    assert run("clean", store.raw.path) == success(lines=1)


def test_failure_reports_error_message_and_exit_code(run, folder):
    exit_code, [report] = run("refresh", folder / "absent")
    assert (
        exit_code == 1 and report["status"] == "error" and "absent" in report["message"]
    )


def test_runs_query_by_name(spark, odd_dir, tmp_path):
    assert (
        main(["query", "top_products", odd_dir, "--output", str(tmp_path / "top")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
