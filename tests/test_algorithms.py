"""Tests comparing the distributed algorithms with local brute-force implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.operators import components, profiling, statistics
from cupel.operators.nearest import find_nearest_site
from cupel.operators.quantiles import exact_quantiles, value_counts
from cupel.operators.shaping import union_widening
from cupel.operators.sketches import find_frequent_values
from tests.support import assert_rows_equal, collect_rows, create_df


def test_quantiles_are_exact_when_a_group_spans_many_partitions(spark, settings):
    settings(
        {"spark.sql.shuffle.partitions": "11", "spark.sql.adaptive.enabled": "false"}
    )
    rng = random.Random(2)
    groups = {
        "large": [rng.lognormvariate(0, 3) for _ in range(2_000)],
        "mostly one value": [0.0] * 700
        + [float(rng.randint(-9, 9)) for _ in range(300)],
        "single": [4.0],
        None: [1.0, 2.0],
    }
    probabilities = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rows.append(("no value", None))
    counts_df = value_counts(create_df(spark, "k string, v double", rows), ["k"], "v")
    assert counts_df.where("k = 'large'").select("slice").distinct().count() > 5
    expected = [
        (key, *np.quantile(groups[key], list(probabilities.values())).tolist())
        for key in groups
    ]
    assert_rows_equal(exact_quantiles(counts_df, ["k"], probabilities), expected)


def test_describe_summarizes_all_numeric_columns(spark):
    df = create_df(
        spark, "`a.b` int, c double, t string", [(1, math.nan, "x"), (3, None, "y")]
    )
    expected = [
        ("a.b", 2, 2.0, math.sqrt(2), 1.0, 1.5, 2.0, 2.5, 3.0),
        ("c", 0, *[None] * 7),
    ]
    assert_rows_equal(profiling.describe(df), expected)
    with pytest.raises(ValueError, match="no numeric column"):
        profiling.describe(df.select("t"))


def test_cardinality_estimate_is_within_tolerance_and_counts_empty_strings(spark):
    df = spark.range(200_000).withColumns(
        {"empty": F.lit(""), "none": F.lit(None).cast("int")}
    )
    actual = {
        name: counts
        for name, *counts in collect_rows(profiling.estimate_column_cardinality(df))
    }
    assert actual == {
        "id": [200_000, pytest.approx(200_000, rel=0.03)],
        "empty": [200_000, 1],
        "none": [0, 0],
    }


def test_frequent_values_are_found_when_long_tail_exceeds_sketch_capacity(spark):
    exact_counts = Counter({"robot": 20_000, "": 900, "busy": 650, "middling": 400})
    exact_counts.update(map(str, range(38_050)))
    values = [*exact_counts.elements(), None]
    random.Random(3).shuffle(values)
    df = create_df(spark, "g int, v string", [(1, value) for value in values])
    actual = collect_rows(find_frequent_values(df, "g", "v", min_share=0.01))
    assert {value for _, value, _, _ in actual} == {"robot", "", "busy"}
    for _, value, n, n_total in actual:
        assert n_total == 60_000
        assert 0 <= n - exact_counts[value] <= 0.0025 * n_total


def test_connected_components_converge_in_logarithmic_iterations_on_chain_and_star(
    spark,
):
    rng = random.Random(4)
    nodes = rng.sample(range(10_000), 1_000)
    chain = nodes[:500]
    star_nodes = nodes[500:800]
    other_nodes = nodes[800:]
    edges = [*zip(chain, chain[1:]), *((max(star_nodes), node) for node in star_nodes)]
    edges += [(rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(120)]

    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]

    with patch.object(
        components, "_large_star", wraps=components._large_star
    ) as large_star_spy:
        actual_df = components.connected_components(
            create_df(spark, "a int, b int", edges), "a", "b"
        )
    assert_rows_equal(actual_df, expected)
    assert large_star_spy.call_count <= 2 * math.log2(len(chain))


def _distance_metres(point_a: tuple[float, float], point_b: tuple[float, float]) -> int:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    angle = 2 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    return math.floor(angle * 6_371_000 + 0.5)


@pytest.mark.parametrize(
    "sites_per_cell", [8, 10_000], ids=["divided cells", "whole cells"]
)
def test_nearest_site_handles_dense_clusters_pole_and_antimeridian(
    spark, sites_per_cell
):
    rng = random.Random(5)

    def generate_points(count: int) -> list[tuple[float, float]]:
        samplers = [
            lambda: (rng.gauss(48, 0.01), rng.gauss(2, 0.01)),
            lambda: (rng.gauss(48, 0.8), rng.gauss(2, 0.8)),
            lambda: (rng.uniform(89.7, 90), rng.uniform(-180, 180)),
            lambda: (rng.gauss(0, 0.3), rng.choice([1, -1]) * rng.uniform(179.8, 180)),
        ]
        return [rng.choice(samplers)() for _ in range(count)]

    equidistant_sites = [(-30.0, 0.1), (-30.0, -0.1), (-30.0, 0.1)]
    points = [*generate_points(300), (-30.0, 0.0), (-60.0, 0.0)]
    sites = [*generate_points(400), *equidistant_sites]
    expected = []
    for point_id, point in enumerate(points):
        distance, site_id = min(
            (_distance_metres(point, site), index) for index, site in enumerate(sites)
        )
        expected.append(
            (point_id, site_id, distance)
            if distance <= 25_000
            else (point_id, None, None)
        )

    def create_points_df(id_column: str, positions: list[tuple[float, float]]):
        rows = [(index, *position) for index, position in enumerate(positions)]
        return create_df(spark, f"{id_column} long, lat double, lon double", rows)

    actual_df = find_nearest_site(
        create_points_df("point", points),
        create_points_df("site_id", sites),
        25_000,
        sites_per_cell,
    )
    assert_rows_equal(actual_df, expected)


def test_candidate_pair_count_scales_linearly_in_dense_cluster(spark, monkeypatch):
    rng, pair_counts = random.Random(7), []

    def union_and_count(level_dfs):
        pairs_df = union_widening(level_dfs)
        pair_counts.append(pairs_df.count())
        return pairs_df

    def create_cluster_df(id_column: str, count: int):
        rows = [
            (index, rng.gauss(48, 0.02), rng.gauss(2, 0.02)) for index in range(count)
        ]
        return create_df(spark, f"{id_column} long, lat double, lon double", rows)

    monkeypatch.setattr("cupel.operators.nearest.union_widening", union_and_count)
    for count in (1_000, 16_000):
        find_nearest_site(
            create_cluster_df("point", count),
            create_cluster_df("site_id", count),
            25_000,
        )
        assert pair_counts[-1] < 100 * count
    assert pair_counts[1] < 1.5 * 16 * pair_counts[0]


def test_least_squares_matches_numpy_and_returns_null_when_singular(spark):
    rng = np.random.default_rng(6)
    x = rng.normal([1e6, 50, 3], [5, 20, 0.01], (200, 3))
    y = x @ [0.5, -0.2, 40] + rng.normal(0, 1, 200)
    groups = {
        "plain": np.column_stack([x, y]),
        "constant target": np.column_stack([x, np.full(200, 0.1)]),
        "constant predictor": np.column_stack([x[:, :2], np.full(200, 0.1), y]),
        "collinear": np.column_stack([x[:, 1:], 2 * x[:, 1] - x[:, 2], y]),
    }
    rows = [
        (name, *sample)
        for name, samples in groups.items()
        for sample in samples.tolist()
    ]
    samples_df = create_df(
        spark, "k string, a double, b double, c double, y double", rows
    )
    fits_df = statistics.fit_least_squares(samples_df, ["k"], ["a", "b", "c"], "y")
    fits = {key: fit for key, _, *fit in collect_rows(fits_df)}

    slopes, (residual,), *_ = np.linalg.lstsq(x - x.mean(0), y - y.mean())
    expected = [y.mean() - x.mean(0) @ slopes, *slopes, 1 - residual / (200 * y.var())]
    assert fits["plain"] == pytest.approx(expected, rel=1e-6)
    assert fits["constant target"] == pytest.approx([0.1, 0, 0, 0, None])
    assert fits["constant predictor"] == fits["collinear"] == [None] * 5


def test_correlation_is_null_when_variance_is_only_rounding_error(spark):
    df = create_df(
        spark, "x double, y double", [(0.1 + 0.2, 1.0), (0.3, 2.0), (0.3, 4.0)]
    )
    x, y = F.col("x"), F.col("y")
    assert_rows_equal(
        df.agg(statistics.pearson_corr(x, y), statistics.pearson_corr(y, -y)),
        [(None, -1.0)],
    )
