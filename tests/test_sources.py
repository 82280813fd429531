"""Reading raw extracts and lookups, typing them, merging copies and writing tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from blotter.sources import schemas as S
from blotter.sources.readers import read_incident_csv
from blotter.sources.sinks import is_complete_table, write_new_table, write_table_once

HEADER = ("DR_NO,Date Rptd,DATE OCC,TIME OCC,AREA,AREA NAME,Rpt Dist No,Part 1-2,Crm Cd,"
          "Crm Cd Desc,Mocodes,Vict Age,Vict Sex,Vict Descent,Premis Cd,Premis Desc,"
          "Weapon Used Cd,Weapon Desc,Status,Status Desc,Crm Cd 1,Crm Cd 2,Crm Cd 3,Crm Cd 4,"
          "LOCATION,Cross Street,LAT,LON")


def incident_line(dr, occ="01/08/2020 12:00:00 AM", status="IC", weapon="", lat="34.05",
                  part="1", age="30"):
    # Invented report rows for the test; only the fields the checks read carry values.
    return (f"{dr},01/09/2020 12:00:00 AM,{occ},0930,01,Alder,0101,{part},510,THEFT,"
            f"0416 1822,{age},F,H,101,STREET,{weapon},,{status},Status,510,,,,"
            f"100  MAIN  ST,,{lat},-118.25")


def write_text(path, lines):
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


@pytest.fixture()
def csv_folder(scratch):
    write_text(os.path.join(scratch, "crime_history.csv"), [
        HEADER,
        incident_line("100000001"),
        incident_line("100000001"),
        incident_line("100000002", status="IC"),
        incident_line("100000003", occ="02/30/2020 12:00:00 AM", part="x", age="abc"),
    ])
    write_text(os.path.join(scratch, "crime_recent.csv"), [
        HEADER,
        incident_line("100000002", status="AA"),
        incident_line("100000004", occ="1/8/2021", weapon="102", lat=""),
    ])
    write_text(os.path.join(scratch, "revgeocoding.csv"), [
        "LAT,LON,ZIPcode", "34.05,-118.25,90012", "34.0500,-118.2500,90012-1234", "x,1,90001"])
    write_text(os.path.join(scratch, "income_2015.csv"), [
        "Zip Code,Community,Estimated Median Income",
        '90012,Downtown,"$52,806"', "90012,Other,n/a", "90001,South,41000"])
    write_text(os.path.join(scratch, "police_stations.csv"), [
        "X,Y,FID,DIVISION,LOCATION,PREC",
        "-118.2,34.1,1,CENTRAL,1 MAIN ST,01", "-118.3,34.0,2,SOUTH,2 MAIN ST,x"])
    return scratch


def test_csv_extract_is_read_by_position(spark, csv_folder):
    df = read_incident_csv(spark, os.path.join(csv_folder, "crime_history.csv"))
    assert df.columns == S.INCIDENT_COLUMNS
    bad = df.where(F.col("dr_no") == "100000003").first()
    assert bad.part_1_2 is None and bad.vict_age is None and bad.area == "01"


def test_write_new_table_refuses_existing(spark, scratch):
    target = os.path.join(scratch, "t")
    write_new_table(spark.range(3), target)
    with pytest.raises(FileExistsError):
        write_new_table(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3


def test_write_once_skips_complete_table(spark, scratch):
    target = os.path.join(scratch, "once")
    assert write_table_once(spark.range(3), target) is True
    assert is_complete_table(spark, target)
    assert write_table_once(spark.range(7), target) is False
    assert spark.read.parquet(target).count() == 3


def test_uncommitted_folder_at_target_is_reported_not_removed(spark, scratch):
    target = os.path.join(scratch, "half")
    spark.range(3).write.parquet(target)
    os.remove(os.path.join(target, "_SUCCESS"))
    with pytest.raises(RuntimeError):
        write_table_once(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3


def test_a_table_that_appears_while_writing_stays_unchanged(spark, scratch, monkeypatch):
    from blotter.sources import sinks
    target = f"{scratch}/table"
    spark.range(3).write.parquet(target)
    monkeypatch.setattr(sinks, "path_exists", lambda *_: False)
    with pytest.raises(FileExistsError):
        sinks.write_new_table(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3
    assert not [name for name in os.listdir(target) if "staging" in name]
