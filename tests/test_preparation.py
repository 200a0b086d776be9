"""The preparation job over a folder of raw CSV files."""

import os
import re
import tempfile

import pytest
from pyspark.errors import AnalysisException
from contrail.plans.preparation import CLEAN_LANDING_FILES_SQL, clean_landing_files, run_clean_landing_files
from tests.builders import  states
from tests.duckdb_check import assert_matches_sql
from tests.test_csv import GOOD, HEADER


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_landing_files_match_duckdb_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(run_clean_landing_files(spark, folder), folder, CLEAN_LANDING_FILES_SQL)


LINES = "source_file string, line_number long, line string"


def test_bad_lines_are_set_aside_and_a_target_is_never_touched_twice(spark, tmp_path):
    """The lines are made up; the first file has whole minutes only, the second one doesn't."""
    bad = ["", "cut,short", GOOD.replace("2021-01-01", "2021-13-01"), HEADER, GOOD + " ", "x" * 200_000]
    minutes = lambda text: GOOD.replace(",18.00,18.00,", f",{text},{text},")
    rows = [("a.csv", i, line) for i, line in enumerate([HEADER, minutes("18"), GOOD, *bad], 1)]
    rows += [("b.csv", 1, HEADER), ("b.csv", 2, minutes("18.5")), ("c.csv", 1, HEADER)]
    lines = spark.createDataFrame(rows, LINES).repartition(3)
    codes = spark.createDataFrame([(c, f"{c} Field ", c, "S1", "USA", 1.0, 2.0) for c in set(re.findall('"([A-Z]{3})"', GOOD))],
                                  "IATA string, AIRPORT string, CITY string, STATE string, COUNTRY string, LATITUDE double, LONGITUDE double")
    (tmp_path / "states.tsv").write_text("Státe One\tSt.\tS1\nState, Two\tSt.\tS2\n", encoding="utf-8")
    target = f"{tmp_path}/out"
    found = clean_landing_files(lines, codes, f"{tmp_path}/states.tsv", target)
    assert found.count() == 3 and {r.ORIGIN_STATE_FULL_NAME for r in found.collect()} == {"Státe One"}
    assert found.where("ORIGIN_AIRPORT_FULL_NAME LIKE '% '").count() == 3
    assert sorted(r.DepDelay for r in found.collect()) == [18.0, 18.0, 18.5]
    quarantine = spark.read.parquet(f"{target}/quarantine")
    assert sorted((r.line_number, r.line) for r in quarantine.collect()) == [(i, line) for i, line in enumerate(bad, 4)]
    before = sorted(p.name for p in tmp_path.rglob("*"))
    with pytest.raises(AnalysisException):
        clean_landing_files(lines, codes, f"{tmp_path}/states.tsv", target)
    assert sorted(p.name for p in tmp_path.rglob("*")) == before
