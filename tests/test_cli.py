"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, expected_rows
from tillhouse.cli import main
from tillhouse.registry import all_queries


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_follow_requires_source_option_and_updates_live_table(run, loaded, odd_dir):
    command = ("follow", "current_stock", "--lake", loaded.root)
    with pytest.raises(SystemExit, match="needs --counts"):
        run(*command)
    run(*command, "--counts", Path(odd_dir, "inventory_updates.parquet"))
    expected = expected_rows(odd_dir, "streaming", "stream_inventory_risk")
    assert_same_rows(loaded.read("current_stock").drop("update_id"), expected)


def test_publishes_reports_alongside_gold_tables(run, loaded, odd_dir):
    run("publish", "--lake", loaded.root, "current_price_list")
    expected = expected_rows(odd_dir, "pricing", "current_price_list")
    assert_same_rows(loaded.read("report_current_price_list"), expected)
    run("gold", "--lake", loaded.root, "--wide")
    expected = expected_rows(odd_dir, "reporting", "sales_wide_mart")
    assert_same_rows(loaded.read("gold_sales_wide"), expected)


def test_every_query_is_documented():
    text = Path(__file__).parents[1].joinpath("docs", "queries.md").read_text("utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == sorted(
        all_queries()
    )


def test_lists_registered_queries_and_writes_query_output(
    run, spark, odd_dir, tmp_path
):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(
        all_queries()
    )
    run("query", "dq_rule_counts", "--data", odd_dir, "--output", tmp_path / "counts")
    output_df = spark.read.parquet(str(tmp_path / "counts"))
    assert_same_rows(output_df, expected_rows(odd_dir, "quality", "dq_rule_counts"))
