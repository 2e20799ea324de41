"""Tests for distributed ranking, percentile and graph operators against Python references."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.comparison import assert_same_rows, rows_of
from tests.support.tables import create_df
from tillwise.operators.graphs import find_ancestors, connected_components
from tillwise.operators.profiling import compute_value_distribution
from tillwise.operators.ranking import with_running_totals


@pytest.fixture
def many_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.mark.usefixtures("many_ranges")
def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aaaaabc"), n, rng.randrange(-5, 9)) for n in range(500)]
    totals, expected = Counter(), []
    for group, n, amount in rows:
        totals[group] += amount
        expected.append((group, n, amount, totals[group]))

    amounts = create_df(
        spark, "group string, n int, amount int", rng.sample(rows, len(rows))
    )
    result = with_running_totals(
        amounts, ["n"], {"total": F.col("amount")}, by=["group"]
    )
    assert_same_rows(rows_of(result), expected)


@pytest.mark.usefixtures("many_ranges")
def test_percentiles_match_numpy_on_skewed_data(spark):
    rng = random.Random(6)
    values = [
        rng.choice([50, rng.randrange(1000), rng.randrange(100)]) for _ in range(2001)
    ]
    quantiles = {f"p{n}": n / 100 for n in (0, 1, 33, 50, 77, 100)}
    row = compute_value_distribution(
        create_df(spark, "v int", [(v,) for v in values]), "v", quantiles
    ).first()
    expected = np.quantile(values, list(quantiles.values()))
    assert [row[name] for name in quantiles] == pytest.approx(expected)
    assert row.stddev_v == pytest.approx(np.std(values, ddof=1))


def test_ancestors_of_deep_chains_cycles_and_orphans(spark):
    parents = {n: n + 1 for n in range(70)} | {100: 101, 101: 102, 102: 100, 103: 100}
    parents |= {200: 200, 201: None}
    expected = set()
    for start in parents:
        node = start
        while node in parents and (start, node) not in expected:
            expected.add((start, node))
            node = parents[node]
    ancestors = find_ancestors(
        create_df(spark, "node bigint, parent bigint", list(parents.items()))
    )
    assert_same_rows(rows_of(ancestors), list(expected))


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = [(n, n + 1) for n in range(2000)]
    star = [(3000, n) for n in range(3001, 3100)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-3, -1)]
    nodes_by_component = defaultdict(list)
    edges = create_df(spark, "node bigint, other bigint", chain + star + cycle)
    for row in connected_components(edges).collect():
        nodes_by_component[row.component].append(row.node)
    expected = [[-3, -2, -1], list(range(2001)), list(range(3000, 3100))]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
    assert all(label in nodes for label, nodes in nodes_by_component.items())
