"""Test the skew-handling operators against brute-force Python implementations."""

import math
import statistics
from collections import defaultdict
from itertools import accumulate, combinations, groupby, islice
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from airshed.functions.geo import EARTH_RADIUS_M, to_cartesian
from airshed.operators import proximity, readings
from airshed.operators.components import connected_components
from airshed.operators.medians import distributed_median
from airshed.operators.relational import join_lookup
from airshed.operators.timelines import (
    Timeline,
    fill_forward,
    running_sum,
    collapse_consecutive_rows,
)
from airshed.plans.common import load_deduplicated_readings
from airshed.sources.tables import create_small_table
from tests.helpers import (
    assert_results_equal,
    settings,
    run_reference_sql,
    to_sorted_tuples,
)

POSITION_SCHEMA = "position struct<latitude: double, longitude: double>"


@pytest.fixture(scope="module")
def series():
    """Return ordered (time, value) pairs per key, including a null key and a hot key."""
    rng = Random(3)
    values = [1, 1, 1, 2, None]
    return {
        key: [(t, rng.choice(values)) for t in sorted(rng.sample(range(400), size))]
        for key, size in (("hot", 300), (None, 40), ("single", 1))
    }


def create_df_and_timeline(spark, series, block_size):
    rows = [(key, *pair) for key, pairs in series.items() for pair in pairs]
    Random(4).shuffle(rows)
    timeline = Timeline(["key"], ["t"], floor(col("t") / block_size))
    return create_small_table(spark, "key string, t int, value bigint", rows), timeline


@pytest.mark.parametrize("block_size", [1, 7, 1_000])
def test_running_sum_and_fill_forward_are_independent_of_block_size(
    spark, series, block_size
):
    def compute_expected(combine):
        return {
            (key, t, value)
            for key, pairs in series.items()
            for (t, _), value in zip(pairs, accumulate((v for _, v in pairs), combine))
        }

    df, timeline = create_df_and_timeline(spark, series, block_size)
    expected_sums = compute_expected(
        lambda total, value: total if value is None else (total or 0) + value
    )
    assert set(to_sorted_tuples(running_sum(df, timeline, "value"))) == expected_sums
    assert set(
        to_sorted_tuples(fill_forward(df, timeline, ["value"]))
    ) == compute_expected(lambda old, new: new or old)


@pytest.mark.parametrize("block_size", [1, 3, 7, 1_000])
def test_collapse_consecutive_rows_is_independent_of_block_size(
    spark, series, block_size
):
    expected = set()
    for key, pairs in series.items():
        runs = [
            (value, [t for t, _ in run])
            for value, run in groupby(pairs, lambda p: p[1])
        ]
        for (value, run), (_, next_run) in zip(runs, [*runs[1:], (None, [None])]):
            if len(run) != 2:
                expected.add((key, value, run[0], run[-1], next_run[0], len(run)))
    df, timeline = create_df_and_timeline(spark, series, block_size)
    result_df = collapse_consecutive_rows(
        df, timeline, same=["value"], keep=col("length") != 2
    )
    flat_df = result_df.selectExpr(
        "key", "value", "first.t a", "last.t b", "following.t c", "length"
    )
    assert set(to_sorted_tuples(flat_df)) == expected


def test_distributed_median_is_exact(spark):
    rng = Random(5)
    groups = {
        size: [
            rng.choice([0.0, -999.0, 1e12, rng.uniform(-5, 50)]) for _ in range(size)
        ]
        for size in (1, 2, 3, 4, 10, 11, 200, 201)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = distributed_median(
        create_small_table(spark, "key int, x double", rows), ["key"], "x", "m"
    )
    assert dict(to_sorted_tuples(medians_df)) == {
        key: statistics.median(xs) for key, xs in groups.items()
    }


def test_large_group_outliers_and_profiles_match_reference_sql(spark, hostile_dir):
    readings_df = load_deduplicated_readings(spark, hostile_dir)
    outliers_df = readings.detect_outliers(readings_df, max_group_rows=40)
    assert_results_equal(
        outliers_df, run_reference_sql(hostile_dir, "reading_outliers")
    )
    profiles_df = readings.diurnal_profiles(readings_df, max_group_rows=2)
    assert_results_equal(
        profiles_df, run_reference_sql(hostile_dir, "diurnal_profiles")
    )


def test_join_lookup_allows_aqe_skew_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "id"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_conf):
        joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        result_df = joined_df.groupBy("key").agg(F.max("count"), F.min("id"))
        assert (None, 20_000, 0) in result_df.collect()
        assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def find_components_brute_force(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def group_nodes_by_label(df) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in df.collect():
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = Random(6)
    edges = [(node, node + 1) for node in range(500)] + [
        (1_000, n) for n in range(1_001, 1_300)
    ]
    edges += [tuple(rng.sample(range(2_000, 2_300), 2)) for _ in range(150)]
    nodes = {node for edge in edges for node in edge}
    edges_df = create_small_table(
        spark, "one int, other int", [*edges, *edges[:9], (9_000, 9_000)]
    )
    assert group_nodes_by_label(
        connected_components(edges_df)
    ) == find_components_brute_force(nodes, edges)


def haversine_distance_m(origin, target) -> int:
    half_dlat, half_dlon = (math.radians(b - a) / 2 for a, b in zip(origin, target))
    cos_lat_product = math.cos(math.radians(origin[0])) * math.cos(
        math.radians(target[0])
    )
    half_chord = math.sqrt(
        math.sin(half_dlat) ** 2 + cos_lat_product * math.sin(half_dlon) ** 2
    )
    return round(2 * EARTH_RADIUS_M * math.asin(min(1, half_chord)))


def generate_random_coordinates(rng, count, lat, lon, spread_deg):
    return [
        (lat + rng.uniform(-1, 1) * spread_deg, lon + rng.uniform(-1, 1) * spread_deg)
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def places():
    """Return coordinates covering varied densities, duplicates, a pole and the antimeridian."""
    rng = Random(7)
    coords = [(10.0, 10.0)] * 30 + [(90.0, float(lon)) for lon in range(-180, 180, 40)]
    for spread_deg in (1e-7, 3e-5, 1e-3, 0.05, 0.4):
        coords += generate_random_coordinates(rng, 90, 10, 10, spread_deg)
    coords += [(rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(20)]
    coords += [
        (lat, (lon + 180) % 360 - 180)
        for lat, lon in generate_random_coordinates(rng, 40, 0, 180, 0.1)
    ]
    rng.shuffle(coords)
    return coords


def test_nearest_neighbours_match_brute_force(spark, places):
    expected = []
    for origin_id, origin in enumerate(places):
        candidates = sorted(
            (haversine_distance_m(origin, target), i)
            for i, target in enumerate(places)
            if i != origin_id
        )
        expected += [
            (origin_id, rank, i, d)
            for rank, (d, i) in enumerate(candidates[:3], 1)
            if d <= 10_000
        ]
    points_df = create_small_table(
        spark, f"id int, {POSITION_SCHEMA}", enumerate(places)
    )
    assert (
        to_sorted_tuples(proximity.find_nearest_neighbours(points_df, 3, 10_000))
        == expected
    )


def test_colocated_neighbours_break_ties_by_lowest_id(spark):
    coords = generate_random_coordinates(Random(9), 3_000, 10, 10, 5e-6)
    sites_df = create_small_table(
        spark, f"id int, {POSITION_SCHEMA}", enumerate(coords)
    )
    sites_df = sites_df.withColumn("point", to_cartesian(col("position")))
    resolved = proximity._find_colocated_neighbours(sites_df, 4).collect()
    assert len(resolved) > 2_950
    for origin, neighbours in resolved:
        tied_ids = (
            point_id
            for point_id, target in enumerate(coords)
            if haversine_distance_m(origin, target) == 0
        )
        assert neighbours == [(0, point_id) for point_id in islice(tied_ids, 4)]


def test_clusters_match_brute_force_when_sampling_is_inconclusive(spark, places):
    rng = Random(8)
    metres_per_degree = math.radians(EARTH_RADIUS_M)
    dense_clusters = generate_random_coordinates(
        rng, 250, 0, 0, 1e-3
    ) + generate_random_coordinates(rng, 250, 0, 5_400 / metres_per_degree, 1e-3)
    coords_by_day = {
        "scattered": places,
        "just linked": [
            *dense_clusters,
            (0, 200 / metres_per_degree),
            (0, 5_200.4 / metres_per_degree),
        ],
        "just apart": [
            *dense_clusters,
            (0, 200 / metres_per_degree),
            (0, 5_200.6 / metres_per_degree),
        ],
    }
    rows, expected = [], set()
    for day, coords in coords_by_day.items():
        coords_by_id = {f"{day} {i}": coord for i, coord in enumerate(coords)}
        rows += [(point_id, day, coord) for point_id, coord in coords_by_id.items()]
        edges = [
            (a, b)
            for a, b in combinations(coords_by_id, 2)
            if haversine_distance_m(coords_by_id[a], coords_by_id[b]) <= 5_000
        ]
        expected |= find_components_brute_force(coords_by_id, edges)
    assert {502, 251} <= set(map(len, expected))
    points_df = create_small_table(
        spark, f"id string, day string, {POSITION_SCHEMA}", rows
    )
    clusters_df = proximity.cluster_by_distance(points_df, "day", 5_000)
    assert group_nodes_by_label(clusters_df.select("id", "cluster")) == expected
