"""Physical plans have the shape that scales: broadcast lookups, no Python UDFs,
pushed-down filters and a bounded series window."""

from __future__ import annotations

import pytest

from carecount.operators.features import series_history, training_table
from carecount.plans import modeling, reports
from carecount.sources.tables import read_star


@pytest.fixture
def plan_of(capsys):
    def render(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return render


@pytest.mark.parametrize(
    "job",
    [reports.overview, reports.search_page, reports.clean_visits, modeling.training_table],
)
def test_no_python_udf(spark, small_dir, plan_of, job):
    text = plan_of(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_search_broadcasts_dimensions(spark, small_dir, plan_of):
    text = plan_of(reports.search_visits(spark, small_dir))
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text


def test_filter_reaches_scan(spark, small_dir, plan_of):
    text = plan_of(reports.filter_visits(spark, small_dir))
    assert "PushedFilters: [" in text and "EqualTo(year,2024)" in text


def test_series_window_is_bucketed(spark, small_dir, plan_of):
    star = read_star(spark, small_dir)
    rows = training_table(star.visits, star.plans, star.facilities, star.services)
    text = plan_of(series_history(rows))
    assert "_chunk" in text
    # The row-level window is partitioned by series, period and id chunk, never by the series alone.
    window_lines = [line for line in text.splitlines() if "Window [collect_list" in line]
    assert window_lines and all("_chunk" in line for line in window_lines)
