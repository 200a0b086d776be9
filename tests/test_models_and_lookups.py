"""Values of searches, regressors, metrics, lookups and the route map. All rows are made up for the tests."""

import itertools

import pytest
from pyspark.ml.linalg import Vectors
from contrail.operators.routes import route_map_view
from contrail.sources.tables import read_states_tsv
from tests.builders import airports, cleaned_rows


@pytest.fixture(scope="module")
def grid_rows(spark):
    """Every pair of five values ten times; the label depends on the first alone, in one straight line."""
    rows = [(Vectors.dense([float(a), float(b)]), 3.0 * a + 1) for a, b in itertools.product(range(5), repeat=2)] * 10
    return spark.createDataFrame(rows, ["features", "label"]).cache()


def test_route_map_names_and_sizes(spark):
    flights = cleaned_rows(spark, [{"Dest": d} for d in ("BBB", "BBB", "BBB", "PRR", "PRR", "ZZZ")])
    found = {r.Dest: r for r in route_map_view(flights, airports(spark), origin="AAA").collect()}
    assert found.keys() == {"BBB", "PRR"}  # ZZZ has no name
    assert found["BBB"].ORIGIN_AIRPORT_FULL_NAME == "Alpha Field" and found["PRR"].label == "Port Field: 2"
    assert found["BBB"].weight > found["PRR"].weight and all(r["size"] == r.weight * 20 + 1 for r in found.values())


def test_lookup_without_header_keeps_its_first_row(spark, tmp_path):
    (tmp_path / "states.tsv").write_text("Ålund\tÅl.\tAL\nNew Place\t\tNP\n", encoding="utf-8")
    assert [tuple(r) for r in read_states_tsv(spark, str(tmp_path / "states.tsv")).collect()] == [("Ålund", "Ål.", "AL"), ("New Place", None, "NP")]
