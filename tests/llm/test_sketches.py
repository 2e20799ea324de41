import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.comparison import rows_of
from tillwise.llm.sketches import merge_sketches, estimate_quantiles, build_sketches

QUANTILES = {"least": 0.0, "lower": 0.25, "median": 0.5, "high": 0.99, "greatest": 1.0}


def build_test_sketch(spark, rows, group_cols):
    values_df = spark.createDataFrame(rows, "name string, part int, value double")
    return build_sketches(values_df, group_cols, F.col("value"), error=0.01)


def test_quantiles_are_within_relative_error(spark):
    rng = np.random.default_rng(0)
    groups = {
        "long tail": rng.lognormal(0, 4, 1001),
        "both signs": rng.normal(0, 1, 1001),
        "mostly zero": rng.random(1001) * (rng.random(1001) < 0.1),
        None: np.ones(3),
    }
    rows = [
        (name, 0, float(value)) for name, values in groups.items() for value in values
    ]
    rows += [(None, 0, None), ("only nulls", 0, None)]
    quantile_rows = estimate_quantiles(
        build_test_sketch(spark, rows, ["name"]), ["name"], **QUANTILES
    ).collect()
    assert {row.name: row.n for row in quantile_rows} == {
        name: len(groups[name]) for name in groups
    }
    for name, _, *estimates in quantile_rows:
        exact = np.quantile(
            groups[name], list(QUANTILES.values()), method="inverted_cdf"
        )
        assert estimates == pytest.approx(exact, rel=0.01 + 1e-12)


def test_merged_partial_sketches_equal_full_sketch(spark):
    rows = [("all", n % 7, n / 100) for n in range(5000)]
    merged_df = merge_sketches(
        build_test_sketch(spark, rows, ["name", "part"]), ["name"]
    )
    full_sketch = sorted(rows_of(build_test_sketch(spark, rows, ["name"])))
    assert sorted(rows_of(merged_df)) == full_sketch
    assert len(full_sketch) < 300


def test_handles_empty_table_and_rejects_zero_relative_error(spark):
    assert (
        estimate_quantiles(
            build_test_sketch(spark, [], ["name"]), ["name"], median=0.5
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        build_sketches(spark.range(1), [], F.col("id"), error=0)
