"""Whole rows are only shuffled where their report number may occur several times. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.operators import repeats
from blotter.plans import quality
from blotter.sources import schemas as S


def extract(spark, numbers, status="IC"):
    """Rows of an extract with the given report numbers, empty but for a status."""
    rows = spark.createDataFrame([(n,) for n in numbers], "dr_no string")
    return rows.select(*(F.lit(status if f.name == "status" else None).cast(f.dataType).alias(f.name)
                         if f.name != "dr_no" else "dr_no" for f in S.RAW_INCIDENT_SCHEMA))


def merges_only_marked_rows(df) -> bool:
    """Do only rows take part in merging that marks of repeated numbers let through?"""
    return "_marks" in df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_with_repeated_keys_are_told_apart(spark, monkeypatch):
    numbers = [str(i) for i in range(500)] + ["7", "7", "8", None, None]
    rows = spark.createDataFrame([(n, i) for i, n in enumerate(numbers)], "number string, place int")
    for slots in (1 << 26, 64):
        monkeypatch.setattr(repeats, "SLOTS", slots)
        once, several = (sorted(x.place for x in part.collect()) for part in repeats.split_repeated(rows, "number"))
        assert sorted(once + several) == list(range(len(numbers)))
        assert {7, 8, *range(500, 505)} <= set(several)
        assert len(several) < 60


def test_auditing_copies(spark):
    older, newer = extract(spark, ["1", "2", "2", None, None]), extract(spark, ["2", "3", None], "AA")
    audit = quality.duplicate_report_audit(older, newer)
    assert merges_only_marked_rows(audit)
    assert [tuple(r) for r in audit.collect()] == [(None, 2, 1, 2, True), ("2", 2, 1, 2, True)]


def test_counting_repeated_rows(spark):
    rows = extract(spark, ["1", "2", "2", None, None]).union(extract(spark, ["2"], "AA"))
    report = quality.extract_quality(rows, "crime_history")
    assert merges_only_marked_rows(report)
    counts = {r.rule: r.row_count for r in report.collect()}
    assert set(counts) == set(quality.QUALITY_RULES)
    assert (counts["repeated_row"], counts["repeated_dr_no"], counts["point_missing"]) == (2, 3, 6)
