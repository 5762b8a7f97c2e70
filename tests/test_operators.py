"""Tests that skew-resistant operators match their standard equivalents and distribute hot keys across tasks."""

import logging
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tests.support.compare import assert_same_rows, rows
from tests.support.plain_model import group_by
from wipeledger.catalog import QUERIES
from wipeledger.operators import graphs
from wipeledger.operators.bloom import build_bloom_filter, probe_bloom_filter
from wipeledger.operators.dedup import keep_first, keep_last
from wipeledger.operators.graphs import connected_components, nearest_sources
from wipeledger.operators.joins import BROADCAST_SETTING, Lookup, join_skewed
from wipeledger.operators.sequences import (
    RunningMax,
    Sum,
    as_of_join,
    lead_non_null,
    lag_non_null,
    row_index,
    with_window_measures,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where two thirds of the rows share one key. Some keys and most values are null."""
    key_expr = "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 5 > 0 THEN concat('k', id % 97) END AS key"
    return spark.range(6000).selectExpr(
        "id",
        key_expr,
        "id * 7 % 50 AS time",
        "if(id % 1100 < 3, id % 17, NULL) AS value",
    )


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in rows(df.checkpoint().groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("key", [["key"], []])
@pytest.mark.parametrize("tasks", [1, 13])
def test_window_measures_match_native_window_functions(skewed, setting, key, tasks):
    setting("spark.sql.shuffle.partitions", tasks)
    value = F.col("value")
    measures = {
        "a": Sum(value),
        "b": Sum(value, True),
        "c": lag_non_null(value),
        "d": lead_non_null(value),
        "e": RunningMax(value),
    }
    window = Window.partitionBy(*key).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.zeroifnull(F.sum(value).over(preceding_window)).alias("a"),
        F.sum(value).over(Window.partitionBy(*key)).alias("b"),
        F.last(value, True).over(preceding_window).alias("c"),
        F.first(value, True)
        .over(window.rowsBetween(1, Window.unboundedFollowing))
        .alias("d"),
        F.max(value).over(preceding_window).alias("e"),
    )
    assert rows(with_window_measures(skewed, key, ["time", "id"], **measures)) == rows(
        expected_df
    )


def test_window_measures_split_hot_key_across_partitions(skewed, setting):
    setting("spark.sql.shuffle.partitions", 16)
    assert (
        max_partition_fraction(
            with_window_measures(skewed, ["key"], ["time", "id"], place=row_index())
        )
        < 0.1
    )


@pytest.mark.parametrize("after", [False, True])
def test_as_of_join_finds_nearest_event_excluding_exact_matches_with_lowest_id_tiebreak(
    skewed, after
):
    probes_df = skewed.filter("id < 200").withColumn("time", F.nullif("time", F.lit(7)))
    events_df = skewed.filter("id % 11 = 0").drop("value")
    direction = 1 if after else -1
    event_rows = rows(events_df)

    def find_nearest_event_id(key, time):
        candidates = [
            (direction * (event_time - time), event_id)
            for event_id, event_key, event_time in event_rows
            if key and time is not None and event_key == key
        ]
        return min(
            [candidate for candidate in candidates if candidate[0] > 0],
            default=(None, None),
        )[1]

    matched_df = as_of_join(probes_df, events_df, "key", "time", "id", after).select(
        "id", F.col("match.id").alias("event")
    )
    assert_same_rows(
        matched_df,
        [
            (probe_id, find_nearest_event_id(key, time))
            for probe_id, key, time, _ in rows(probes_df)
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("limit", [0, 10**6])
def test_skewed_join_matches_native_join_above_and_below_broadcast_threshold(
    spark, skewed, setting, how, limit
):
    setting(BROADCAST_SETTING, limit)
    right_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('k3', 3), (NULL, 4), ('unused', 5) AS partners (key, partner)"
    )
    lookup = Lookup(right_df, ["key"])
    joined_df = lookup.join(skewed, how, spread_by=["id"])
    assert lookup.is_small == bool(limit)
    assert rows(joined_df) == rows(
        skewed.join(right_df, "key", how), *joined_df.columns
    )


def test_skewed_join_splits_hot_key_when_too_large_to_broadcast(skewed, setting):
    setting(BROADCAST_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 16)
    joined_df = join_skewed(
        skewed, skewed.groupBy("key").count(), ["key"], "left", spread_by=["id"]
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_skewed_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        join_skewed(
            skewed, skewed.select("key").distinct(), ["key"], "full", spread_by=["id"]
        )


def test_keep_first_and_keep_last_preserve_entire_rows_including_nulls(spark):
    df = spark.sql(
        "VALUES (NULL, 1, NULL), (NULL, 2, 'x'), ('k', NULL, 'y'), ('k', 1, NULL) AS t (key, place, value)"
    )
    assert rows(keep_first(df, ["key"], ["place"])) == [
        (None, 1, None),
        ("k", None, "y"),
    ]
    assert rows(keep_last(df, ["key"], ["place"])) == [(None, 2, "x"), ("k", 1, None)]


def test_connected_components_span_multiple_blocks(spark):
    rng = random.Random(3)
    chain = [(f"chain-{n:04d}", f"chain-{n + 1:04d}") for n in range(1500)]
    star = [("star", f"star-{n}") for n in range(1500)]
    tree = [(f"tree-{n}", f"tree-{rng.randrange(n)}") for n in range(1, 1500)]
    edges = [
        *chain,
        *star,
        *tree,
        ("loop", "loop"),
        ("pair-a", "pair-b"),
        ("pair-b", "pair-a"),
    ]
    component_rows = rows(
        connected_components(
            spark.createDataFrame(edges, ["a", "b"]), largest_block=400
        )
    )
    expected = group_by(
        sorted({node for edge in edges for node in edge}),
        lambda node: node.split("-")[0],
    )
    components = [
        [node for node, _ in group]
        for group in group_by(component_rows, lambda row: row[1]).values()
    ]
    assert components == list(expected.values())


def test_nearest_sources_handles_component_larger_than_block(spark):
    spokes = [
        (f"spoke-{n}", endpoint) for n in range(200) for endpoint in ("hub", f"tip-{n}")
    ]
    edges_df = spark.createDataFrame([*spokes, ("far", "away")], ["a", "b"])
    sources_df = spark.createDataFrame([("tip-9",), ("tip-10",), ("alone",)], ["node"])
    expected = {"hub": (2, "tip-10"), "alone": (0, "alone")}
    for n in range(200):
        tip_is_source = n in (9, 10)
        expected[f"spoke-{n}"] = (1, f"tip-{n}") if tip_is_source else (3, "tip-10")
        expected[f"tip-{n}"] = (0, f"tip-{n}") if tip_is_source else (4, "tip-10")
    assert_same_rows(
        nearest_sources(edges_df, sources_df, largest_block=150),
        [(node, *hops_and_source) for node, hops_and_source in expected.items()],
    )


def test_nearest_sources_fully_traverses_long_chains_joined_by_hub(spark):
    chains = [
        (f"{prefix}{n}", f"{prefix}{n + 1}") for prefix in "xy" for n in range(1500)
    ]
    spokes = [
        (endpoint, "hub")
        for endpoint in ("x1500", "y0", *[f"leaf\0{n}" for n in range(3000)])
    ]
    edges_df = spark.createDataFrame(chains + spokes, ["a", "b"])
    distances = {endpoint: 1502 for endpoint, _ in spokes} | {"hub": 1501}
    distances |= {
        f"{prefix}{n}": offset + n
        for prefix, offset in (("x", 0), ("y", 1502))
        for n in range(1501)
    }
    result_df = nearest_sources(
        edges_df, spark.sql("SELECT 'x0' AS node"), largest_block=2000
    )
    assert_same_rows(
        result_df, [(node, distance, "x0") for node, distance in distances.items()]
    )


def test_nearest_sources_fully_traverses_long_chain(spark):
    edges_df = spark.range(5000).selectExpr(
        "cast(id AS string) AS a", "cast(id + 1 AS string) AS b"
    )
    assert_same_rows(
        nearest_sources(edges_df, spark.sql("SELECT '0' AS node")),
        [(str(n), n, "0") for n in range(5001)],
    )


def test_nearest_sources_iterations_scale_with_block_count_not_hop_count(spark, caplog):
    nodes = [f"n{node_id}" for node_id in random.Random(4).sample(range(10**6), 2001)]
    edges_df = spark.createDataFrame(list(zip(nodes, nodes[1:])), ["a", "b"])
    with caplog.at_level(logging.DEBUG, graphs.log.name):
        result_df = nearest_sources(
            edges_df, spark.createDataFrame([nodes[:1]], ["node"]), largest_block=200
        )
    assert_same_rows(
        result_df, [(node, hops, nodes[0]) for hops, node in enumerate(nodes)]
    )
    assert sum(record.name == graphs.log.name for record in caplog.records) <= 4 * 10


def test_nearest_sources_traverses_tree_without_hubs_across_blocks(spark):
    edges_df = spark.range(1, 1365).selectExpr(
        "cast(id AS string) AS a", "cast((id - 1) div 4 AS string) AS b"
    )
    depths = [depth for depth in range(6) for _ in range(4**depth)]
    result_df = nearest_sources(
        edges_df, spark.sql("SELECT '0' AS node"), largest_block=700
    )
    assert_same_rows(
        result_df, [(str(node), depth, "0") for node, depth in enumerate(depths)]
    )


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark):
    serials_df = spark.range(100_000).selectExpr(
        "lpad(id, 15, '0') AS serial", "id % 2 = 0 AS known"
    )
    bloom_filter_df = build_bloom_filter(serials_df.filter("known"), "serial")
    positive_counts = dict(
        rows(
            probe_bloom_filter(serials_df, "serial", bloom_filter_df, "maybe")
            .groupBy("known")
            .agg(F.count_if("maybe"))
        )
    )
    assert positive_counts[True] == 50_000 and positive_counts[False] < 250
    assert bloom_filter_df.count() * 32 < 50_000 * 3
