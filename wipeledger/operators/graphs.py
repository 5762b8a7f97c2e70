"""Connected components and multi-source shortest paths over undirected edges (`a`, `b`) with string or numeric IDs.

Edges are partitioned into blocks of bounded size. Each task solves its block locally, and Spark
shuffles only results that cross blocks. A long chain therefore does not cost one shuffle per edge, and a
high-degree node is split across blocks.
"""

import heapq
import logging
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wipeledger.operators.dedup import keep_first
from wipeledger.operators.joins import join_skewed
from wipeledger.session import materialize, get_parallelism

MIN_BLOCK_SIZE = 50_000
MAX_BLOCK_SIZE = 1_000_000

log = logging.getLogger(__name__)


def connected_components(
    edges: DataFrame, largest_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return each `node` with its `component`, identified by an arbitrary member.

    Each pass contracts every block-local component to a randomly chosen root and links the roots that share
    a node, so the graph shrinks geometrically.
    """
    *earlier_passes, roots = _contract_graph(
        materialize(edges.select("a", "b")), largest_block, with_visits=False
    )
    for pass_roots in reversed(earlier_passes):
        joined = join_skewed(
            pass_roots,
            roots.toDF("root", "final"),
            ["root"],
            "left",
            spread_by=["node"],
        )
        roots = joined.select("node", F.coalesce("final", "root"))
    return roots.toDF("node", "component")


def nearest_sources(
    edges: DataFrame, sources: DataFrame, largest_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return each reachable `node` with its nearest `source` and `distance` in hops; ties go to the smallest source.

    `sources` has one row per source `node`. Neighbours are co-located in blocks, so a path costs one pass per block
    crossed rather than per edge, and each pass searches only the blocks with updated nodes.
    """
    edges = materialize(edges.select("a", "b"))
    num_blocks = _block_count(edges, largest_block)
    block_edges = _assign_blocks_by_locality(edges, num_blocks, largest_block)
    block_nodes = materialize(
        block_edges.select(
            "block", F.explode(F.array("a", "b")).alias("node")
        ).distinct()
    )
    distances = frontier = sources.withColumns(
        {"distance": F.lit(0), "source": F.col("node"), "found_in": F.lit(-1)}
    )
    while True:
        # Propagate each node's update to the other blocks that contain the node.
        updates = frontier.join(block_nodes, "node").where(
            F.col("block") != F.col("found_in")
        )
        seeds = materialize(updates.withColumnRenamed("block", "told"))
        if not (active_blocks := seeds.agg(F.collect_set("told")).first()[0]):
            return distances.drop("found_in")
        log.debug("Searching blocks %s", active_blocks)
        edges_by_block = (
            block_edges.where(F.col("block").isin(active_blocks))
            .repartitionById(num_blocks, "block")
            .groupBy("block")
        )
        seeds_by_block = seeds.repartitionById(num_blocks, "told").groupBy("told")
        reached = edges_by_block.cogroup(seeds_by_block).applyInPandas(
            _run_block_dijkstra, distances.schema
        )
        candidates = distances.withColumn("is_new", F.lit(False)).union(
            reached.withColumn("is_new", F.lit(True))
        )
        shortest = materialize(
            keep_first(
                candidates, ["node"], ["distance", "source", "is_new", "found_in"]
            )
        )
        distances = shortest.drop("is_new")
        frontier = shortest.where("is_new").drop("is_new")


def _block_count(edges: DataFrame, largest_block: int) -> int:
    num_edges = edges.count()
    return max(
        1,
        math.ceil(num_edges / largest_block),
        min(get_parallelism(edges.sparkSession), num_edges // MIN_BLOCK_SIZE),
    )


def _contract_graph(
    edges: DataFrame, largest_block: int, with_visits: bool
) -> list[DataFrame]:
    """Return a `node` to `root` mapping per contraction pass. Roots with remaining edges are the next pass's nodes."""
    passes = []
    while (num_blocks := _block_count(edges, largest_block)) > 1:
        # A node has at most one row per block, which bounds the window partition size.
        parent = F.min_by("root", F.xxhash64("root")).over(Window.partitionBy("node"))
        partitioned = edges.repartitionByRange(num_blocks, "a", "b")
        block_roots = materialize(
            _find_roots_by_block(partitioned, len(passes), with_visits).withColumn(
                "parent", parent
            )
        )
        is_parent = F.col("root") == F.col("parent")
        parent_roots = block_roots.where(is_parent).drop("parent")
        passes.append(keep_first(parent_roots, ["node"], parent_roots.columns))
        edges = materialize(
            block_roots.where(~is_parent)
            .select("root", "parent")
            .distinct()
            .toDF("a", "b")
        )
    return [
        *passes,
        materialize(
            _find_roots_by_block(edges.coalesce(num_blocks), len(passes), with_visits)
        ),
    ]


def _assign_blocks_by_locality(
    edges: DataFrame, num_blocks: int, largest_block: int
) -> DataFrame:
    """Add a `block` column by range-partitioning edges in depth-first order across all contraction passes."""
    if num_blocks == 1:
        return edges.withColumn("block", F.lit(0))
    *earlier_passes, last_pass = _contract_graph(edges, largest_block, with_visits=True)
    traversal = last_pass.select("node", "root", F.array("visit"))
    for pass_roots in reversed(earlier_passes):
        joined = join_skewed(
            pass_roots,
            traversal.toDF("root", "final", "visits"),
            ["root"],
            "left",
            spread_by=["node"],
        )
        visits = F.array_append(F.coalesce("visits", F.array()), F.col("visit"))
        traversal = joined.select("node", F.coalesce("final", "root"), visits)
    edges_with_order = join_skewed(
        edges, traversal.toDF("a", "component", "visits"), ["a"], spread_by=["b"]
    )
    partitioned = edges_with_order.repartitionByRange(
        num_blocks, "component", "visits", "b"
    )
    return materialize(
        partitioned.select("a", "b", F.spark_partition_id().alias("block"))
    )


def _find_roots_by_block(edges: DataFrame, seed: int, with_visits: bool) -> DataFrame:
    """Return each partition's nodes with their `root`: the connected node with the lowest seeded hash.

    `with_visits` adds `visit`, the node's index in a depth-first traversal of the partition.
    """
    node_type = edges.schema["a"].dataType
    arrow_type = to_arrow_type(node_type)
    schema = StructType().add("node", node_type).add("root", node_type)

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = list(batches)
        endpoints = pa.chunked_array(
            [batch[column] for column in ("a", "b") for batch in block], arrow_type
        )
        encoded = endpoints.combine_chunks().dictionary_encode()
        hashes = pd.util.hash_array(
            pd.util.hash_array(np.asarray(encoded.dictionary), categorize=False) + seed
        )
        sort_indices = np.argsort(hashes)
        pairs = np.argsort(sort_indices)[encoded.indices.to_numpy()].reshape(2, -1).T
        nodes = encoded.dictionary.take(sort_indices)
        visits = (
            {"visit": _depth_first_numbers(pairs, len(nodes))} if with_visits else {}
        )
        yield pa.record_batch(
            {"node": nodes, "root": nodes.take(_label_components(pairs, len(nodes)))}
            | visits
        )

    return edges.mapInArrow(
        find_partition_roots, schema.add("visit", "long") if with_visits else schema
    )


def _depth_first_numbers(pairs: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the DFS preorder index of each 0-based node, starting from the lowest-degree nodes."""
    neighbours = [[] for _ in range(num_nodes)]
    for a, b in pairs.tolist():
        neighbours[a].append(b)
        neighbours[b].append(a)
    visit_order = {}
    stack = sorted(range(num_nodes), key=lambda node: -len(neighbours[node]))
    while stack:
        if (node := stack.pop()) not in visit_order:
            visit_order[node] = len(visit_order)
            stack += neighbours[node]
    return np.array([visit_order[node] for node in range(num_nodes)], np.int64)


def _label_components(pairs: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each 0-based node with the smallest node index in its connected component."""
    root = np.arange(num_nodes)
    while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
        np.minimum.at(root, pairs.max(axis=1), pairs.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        pairs = root[pairs]
    return root


def _run_block_dijkstra(
    key: tuple, edges: pd.DataFrame, seeds: pd.DataFrame
) -> pd.DataFrame:
    """Run Dijkstra's algorithm within one block, starting from seed nodes with known distances."""
    neighbours = defaultdict(list)
    for a, b in zip(edges["a"], edges["b"]):
        neighbours[a].append(b)
        neighbours[b].append(a)
    settled = {}
    queue = sorted(zip(seeds["distance"], seeds["source"], seeds["node"]))
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = (node, distance, source, key[0])
            for neighbour in neighbours[node]:
                heapq.heappush(queue, (distance + 1, source, neighbour))
    return pd.DataFrame(
        settled.values(), columns=["node", "distance", "source", "found_in"]
    )
