"""Invariants that hold on any input, checked on the raw odd tables (NULLs, repeats, junk,
and report numbers whose copies differ inside one extract)."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.plans import calendar, day_parts, income, offences, quality, stations, tables
from blotter.sources.readers import RawTables


def distinct_ids(spark, folder):
    raw = RawTables(spark, folder)
    return raw.history.select("dr_no").union(raw.recent.select("dr_no")).distinct().count()


def test_monthly_counts_add_up_to_distinct_reports(spark, odd):
    total = calendar.run_monthly_incident_counts(spark, odd).agg(F.sum("incident_count")).first()[0]
    assert total == distinct_ids(spark, odd)


def test_rollup_levels_add_up(spark, odd):
    rows = calendar.run_incident_rollup(spark, odd).groupBy("level").agg(
        F.sum("incident_count").alias("n")).collect()
    sums = {r.level: r.n for r in rows}
    assert len(set(sums.values())) == 1 and set(sums) == {"year_month_area", "year_month",
                                                          "year", "total"}


def test_street_row_of_premise_table_equals_street_counts(spark, odd):
    by_premise = {(r.day_segment, r.incident_count) for r in
                  day_parts.run_day_segment_counts_by_premise(spark, odd)
                  .where(F.col("premise") == "STREET").collect()}
    street = {(r.day_segment, r.incident_count) for r in
              day_parts.run_day_segment_counts(spark, odd).collect()}
    assert by_premise == street


def test_zip_matrix_columns_add_to_total(spark, odd):
    bad = day_parts.run_zip_day_segment_matrix(spark, odd).where(
        F.col("morning") + F.col("afternoon") + F.col("evening") + F.col("night")
        + F.col("unknown") != F.col("total")).count()
    assert bad == 0


def test_descent_by_year_contains_the_single_year(spark, small):
    one = {(r.descent, r.incident_count)
           for r in income.run_descent_in_income_extremes(spark, small).collect()}
    by_year = {(r.descent, r.incident_count)
               for r in income.run_descent_in_income_extremes_by_year(spark, small)
               .where(F.col("year") == 2015).collect()}
    assert one == by_year


def test_control_totals_reconcile(spark, odd):
    m = {r.measure: r.value for r in quality.run_ingest_control_totals(spark, odd).collect()}
    assert m["merged_rows"] == m["history_ids"] + m["recent_ids"] - m["shared_ids"]
    assert m["merged_rows"] == distinct_ids(spark, odd)


def test_nearest_mean_not_above_assigned_when_every_area_has_a_station(spark, small):
    if stations.run_areas_without_station(spark, small).count() > 0:
        return
    assigned = {r.year: r for r in stations.run_assigned_distance_by_year(spark, small).collect()}
    for r in stations.run_nearest_distance_by_year(spark, small).collect():
        assert r.incident_count == assigned[r.year].incident_count
        assert r.avg_distance_km <= assigned[r.year].avg_distance_km + 1e-9


def test_upsert_is_idempotent(spark, odd, scratch):
    raw = RawTables(spark, odd)
    target = f"{scratch}/upserted"
    first = sorted(tuple(r) for r in tables.incident_upsert(raw.history, raw.recent, target).collect())
    again = sorted(tuple(r) for r in tables.incident_upsert(raw.history, raw.recent, target).collect())
    assert first == again
    assert len(first) == distinct_ids(spark, odd)


def test_top_offences_keep_ties(spark, odd):
    out = offences.run_top_offences_by_area(spark, odd)
    assert out.where(F.col("offence_rank") > 5).count() == 0
    per_area = out.groupBy("area").count().collect()
    assert all(r["count"] >= 5 for r in per_area if r.area is not None)


def test_table_profile_matches_the_files(spark, odd):
    import os

    import pyarrow.parquet as pq
    spark_names = {"string": "string", "int64": "bigint", "int32": "int", "double": "double"}
    rows = quality.run_table_profile(spark, odd).collect()
    for name in {r.table_name for r in rows}:
        meta = pq.ParquetFile(os.path.join(odd, f"{name}.parquet"))
        schema = meta.schema_arrow
        got = sorted((r.column_position, r.column_name, r.data_type, r.row_count)
                     for r in rows if r.table_name == name)
        want = sorted((i + 1, f.name, spark_names[str(f.type)], meta.metadata.num_rows)
                      for i, f in enumerate(schema))
        assert got == want


def test_upsert_refuses_a_foreign_table(spark, scratch):
    import pytest
    from blotter.plans.tables import merge_incidents
    target = f"{scratch}/foreign"
    spark.range(5).write.parquet(target)
    with pytest.raises(ValueError):
        merge_incidents(target, spark.range(1).selectExpr("cast(id as string) as dr_no"))
    assert spark.read.parquet(target).count() == 5


def test_fact_table_columns_and_one_row_per_incident(spark, odd):
    from blotter.plans.tables import FACT_COLUMNS, run_incident_fact_table
    facts = run_incident_fact_table(spark, odd)
    assert facts.columns == FACT_COLUMNS
    assert facts.count() == distinct_ids(spark, odd)
    unlocated = facts.where(F.col("nearest_precinct").isNull())
    assert unlocated.where(F.col("nearest_distance_km").isNotNull()
                           | F.col("assigned_distance_km").isNotNull()).count() == 0
