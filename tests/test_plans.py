"""Physical plans: no Python evaluation, pushed-down filters on stored tables, broadcast
lookups and no shuffle of incidents to meet stations."""

from __future__ import annotations

import contextlib
import io
import os

from blotter.plans import calendar, day_parts, income, stations


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_headline_queries_run_without_python(spark, small):
    for run in (calendar.run_peak_months, day_parts.run_day_segment_counts,
                income.run_descent_in_income_extremes, stations.run_assigned_distance_by_year,
                stations.run_nearest_distance_by_division):
        text = plan_text(run(spark, small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scans_read_only_needed_columns(spark, small):
    text = plan_text(calendar.run_peak_months(spark, small))
    assert "ReadSchema: struct<dr_no:string,date_occ:string>" in text


def test_top_n_ranks_are_limited_before_the_window_shuffle(spark, small):
    from blotter.plans import offences
    for run in (calendar.run_peak_months, offences.run_top_offences_by_area,
                offences.run_premise_rank_by_year):
        assert plan_text(run(spark, small)).count("WindowGroupLimit") >= 2


def test_join_strategy_comparison(spark, small):
    from blotter.plans import geocoding
    rows = {r.strategy: r for r in geocoding.run_geocode_join_strategies(spark, small).collect()}
    assert rows["broadcast"].join_operator == "BroadcastHashJoin"
    assert rows["merge"].join_operator == "SortMergeJoin"
    assert rows["shuffle_hash"].join_operator == "ShuffledHashJoin"
    assert len(rows) == 4
    assert len({(r.row_count, r.row_checksum) for r in rows.values()}) == 1
    assert rows["merge"].shuffle_exchanges > rows["broadcast"].shuffle_exchanges
