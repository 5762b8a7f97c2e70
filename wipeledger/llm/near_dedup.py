"""Groups near-duplicate documents using b-bit MinHash, without enumerating all pairs within a group.

1. Exact duplicates collapse into one node. Nodes that share an LSH bucket are candidates.
2. Every member of a bucket is compared with the bucket's most central member. This links a group of near duplicates
   of any size in linear time.
3. Buckets that still contain several groups are searched exhaustively for edges between them, in tiles of bounded
   size. Buckets inflated by a common passage are first pruned of texts with too many unique shingles to match.

In both passes, signatures filter out most pairs and the rest are verified on full shingle sets. For verification,
candidates are packed into chunks that co-locate likely matches. A text is shuffled once to each chunk in which it has
potential matches, regardless of how many there are.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wipeledger.llm.batches import make_batch_udf, lengths_to_offsets
from wipeledger.llm.columns import whole_text, expand_struct
from wipeledger.llm.minhash import SKETCH_SCHEMA, MinHash
from wipeledger.operators.graphs import connected_components
from wipeledger.operators.salting import (
    SALT,
    aggregate_salted_groups,
    join_salted_groups,
    add_salt,
    with_group_totals,
)
from wipeledger.operators.sequences import Sum, with_window_measures
from wipeledger.session import materialize

_COMPARISON_REQUESTS_SCHEMA = (
    "array<struct<node: bigint, group: bigint, partner: bigint>>"
)


@dataclass(frozen=True)
class TilingConfig:
    """Sizing for comparison tiles (two blocks of signatures or two chunks of texts). Does not affect results.

    Above `crowd_rows` unlinked texts, counting their shingles is cheaper than comparing their signatures.
    """

    block_rows: int = 256
    chunk_bytes: int = 2**20
    crowd_rows: int = 2048


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id, kept and the text's SHA-256 `digest` for each row of `docs`.

    Texts are split on ASCII whitespace, with A-Z lower-cased; a text shorter than a shingle counts as one shingle.
    `component_id` is the smallest id in the connected component, and the document with that id is marked `kept`.

    Null or blank texts have no shingles and match nothing. Duplicate rows get the same result. Rows with a null id are
    matched as usual, but `component_id` is null only if no member has an id. Other columns are ignored.
    """
    texts = docs.select(
        "doc_id", _text_digest().alias("digest"), whole_text("text").alias("text")
    )
    sketched = expand_struct(
        texts, make_batch_udf(minhash.sketch, SKETCH_SCHEMA)("text")
    )
    sketches = materialize(
        add_salt(
            sketched.withColumn("bytes", F.octet_length("text")).drop("text"),
            ["doc_id"],
        )
    )
    sketch_aggs = [
        F.any_value(name).alias(name)
        for name in ("n_shingles", "buckets", "signature", "bytes")
    ]
    deduplicated = aggregate_salted_groups(
        sketches, "digest", F.min("doc_id").alias("doc_id"), *sketch_aggs
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    groups = _cluster_candidates(
        _find_candidates(nodes, tiling), texts, minhash, tiling
    )
    grouped = _with_groups(
        nodes.select("node", "doc_id", F.struct("digest", SALT).alias("copies")), groups
    )
    with_min_id = with_group_totals(
        grouped, "group", F.min("doc_id").alias("least_id"), spread_by=["node"]
    )
    rows = join_salted_groups(
        sketches, with_min_id.select("copies.*", "least_id"), "digest"
    )
    component = F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(
        F.col("doc_id")
    )
    is_canonical = component.eqNullSafe(F.col("doc_id"))
    return rows.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the original rows that `find_near_duplicates` marks as `kept`, deduplicated on id and text."""
    canonical_keys = (
        find_near_duplicates(docs, minhash, tiling)
        .filter("kept")
        .select(_salted_join_key())
    )
    rows = docs.select(
        "doc_id", _text_digest().alias("digest"), F.struct("*").alias("row")
    ).select(_salted_join_key(), "row")
    return (
        rows.join(canonical_keys, "copy", "semi")
        .dropDuplicates(["copy"])
        .select("row.*")
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(whole_text("text"), 256))


def _salted_join_key() -> Column:
    """Build a null-safe (digest, doc_id) join key. Including the id avoids skew from heavily duplicated texts."""
    return F.struct("digest", "doc_id").alias("copy")


def _with_groups(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    return (
        nodes.join(groups, "node", "left")
        .withColumn("group", F.coalesce("component", "node"))
        .drop("component")
    )


def _filter_by_bucket_totals(
    members: DataFrame, *aggs: Column, having: str = "true"
) -> DataFrame:
    return with_group_totals(
        members,
        "bucket",
        *aggs,
        spread_by=["node"],
        refine=lambda totals: totals.filter(having),
    )


def _find_candidates(nodes: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Return the nodes that share LSH `buckets`, each with a centrality `weight` and an assigned `chunk`."""
    banded = nodes.filter(F.col("n_shingles") > 0).select(
        "node", F.explode("buckets").alias("bucket")
    )
    collisions = _filter_by_bucket_totals(
        banded, F.count("*").alias("size"), having="size > 1"
    )
    node_aggs = F.collect_list("bucket").alias("buckets"), F.sum("size").alias("weight")
    node_buckets = collisions.groupBy("node").agg(
        *node_aggs, F.max(F.struct("size", "bucket")).alias("largest_bucket")
    )
    candidates = node_buckets.join(
        nodes.select("node", _salted_join_key(), "n_shingles", "signature", "bytes"),
        "node",
    )
    padded_bytes = F.greatest("bytes", F.lit(tiling.chunk_bytes // tiling.block_rows))
    with_offsets = with_window_measures(
        candidates, [], ["largest_bucket", "node"], before=Sum(padded_bytes)
    )
    chunk = F.expr(f"before div {tiling.chunk_bytes}").alias("chunk")
    return materialize(
        with_offsets.select(
            "node", "copy", "n_shingles", "signature", "buckets", "weight", chunk
        )
    )


def _cluster_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash, tiling: TilingConfig
) -> DataFrame:
    """Return the connected `component` of each `node` that has a verified match."""
    joined_texts = texts.select(_salted_join_key(), "text").join(
        candidates.drop("buckets", "weight"), "copy"
    )
    candidate_texts = materialize(joined_texts.dropDuplicates(["copy"]).drop("copy"))

    def explode_buckets(nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("bucket", F.explode("buckets")).drop(
            "buckets", "copy", "n_shingles"
        )

    def verify_matches(requests: DataFrame) -> DataFrame:
        tiles = (
            requests.distinct()
            .join(candidate_texts, "node")
            .groupBy(*_canonical_pair("chunk", "partner"))
        )
        return materialize(
            tiles.applyInArrow(
                lambda tile: _find_spanning_edges(tile, minhash), "a bigint, b bigint"
            )
        )

    centre_edges = verify_matches(
        _requests_to_centres(explode_buckets(candidates), minhash)
    )
    grouped = _with_groups(candidates, connected_components(centre_edges))
    pools = _prune_large_pools(
        _find_unresolved_pools(explode_buckets(grouped)),
        candidate_texts,
        minhash,
        tiling.crowd_rows,
    )
    cross_group_edges = verify_matches(
        _build_comparison_requests(pools, minhash, tiling.block_rows)
    )
    return connected_components(centre_edges.union(cross_group_edges))


def _canonical_pair(left_col: str, right_col: str) -> tuple[Column, Column]:
    return F.least(left_col, right_col), F.greatest(left_col, right_col)


def _requests_to_centres(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Emit both nodes of each possible (member, bucket centre) match, with the other node's chunk as `partner`."""
    centre = F.max(F.struct("weight", "node", "chunk", "signature")).alias("centre")
    pairs = _filter_by_bucket_totals(members, centre).filter("node != centre.node")
    may_match_udf = make_batch_udf(
        lambda *pair: minhash.may_be_similar(*map(minhash.unpack, pair)), "boolean"
    )
    endpoints = F.stack(F.lit(2), "node", "centre.chunk", "centre.node", "chunk").alias(
        "node", "partner"
    )
    return (
        pairs.filter(may_match_udf("signature", "centre.signature"))
        .select(endpoints)
        .withColumn("group", F.col("node"))
    )


def _find_unresolved_pools(members: DataFrame) -> DataFrame:
    """Assign a `pool` to members of buckets that still span several groups. `in_core` flags the centre's group.

    Each bucket is its own pool unless one group dominates it. A dominant group fills a bucket in most bands with
    nearly the same members, so all dominated buckets with the same centre are merged and searched once.
    """
    group = F.col("group")
    centre = F.max(F.struct("weight", "node", group)).alias("centre")
    unresolved = _filter_by_bucket_totals(
        members,
        centre,
        (F.min(group) < F.max(group)).alias("is_mixed"),
        having="is_mixed",
    )
    flagged = materialize(
        unresolved.withColumn("in_core", group == F.col("centre.group"))
    )
    with_dominance = _filter_by_bucket_totals(
        flagged, (2 * F.count_if("in_core") >= F.count("*")).alias("is_dominated")
    )
    pool = F.struct(
        "centre.node", F.when(~F.col("is_dominated"), F.col("bucket"))
    ).alias("pool")
    return materialize(
        with_dominance.select(
            pool, "in_core", "node", group, "chunk", "signature"
        ).distinct()
    )


def _prune_large_pools(
    pools: DataFrame, texts: DataFrame, minhash: MinHash, crowd_rows: int
) -> DataFrame:
    """Remove unmatchable nodes from pools with more than `crowd_rows` non-core members. Other pools are unchanged."""
    members = add_salt(pools, ["node"])
    size_flags = aggregate_salted_groups(
        members, "pool", (F.count_if(~F.col("in_core")) > crowd_rows).alias("in_crowd")
    )
    if size_flags.filter("in_crowd").isEmpty():
        return pools
    flagged = materialize(join_salted_groups(members, size_flags, "pool"))
    large_pool_nodes = (
        flagged.filter("in_crowd")
        .select("node", "group")
        .distinct()
        .join(texts, "node")
    )
    unmatchable_nodes = _find_unmatchable_nodes(large_pool_nodes, minhash).withColumn(
        "in_crowd", F.lit(True)
    )
    return materialize(
        flagged.join(unmatchable_nodes, ["node", "in_crowd"], "anti").select(
            *pools.columns
        )
    )


def _find_unmatchable_nodes(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each `node` that shares too few shingles with the other groups in `nodes` to reach the threshold.

    Shingles are compared by hash. A collision only makes a shingle look shared, so it cannot cause a missed match.
    """
    hashes = F.array_distinct(
        make_batch_udf(minhash.shingle_hashes, "array<bigint>")("text")
    )
    shingles = nodes.select(
        "node", "group", "n_shingles", F.explode(hashes).alias("shingle")
    )
    is_exclusive = (F.min("group") == F.max("group")).alias("is_own")
    exclusive_shingles = with_group_totals(
        shingles,
        "shingle",
        is_exclusive,
        spread_by=["node"],
        refine=lambda totals: totals.filter("is_own"),
    )
    n_shingles = F.col("n_shingles")
    exclusive_counts = exclusive_shingles.groupBy("node", "n_shingles").count()
    return exclusive_counts.filter(
        100 * (n_shingles - F.col("count")) < minhash.percent * n_shingles
    ).select("node")


def _build_comparison_requests(
    pools: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Return each `node` that may match a node of another `group` in its pool, with that node's chunk as `partner`.

    Each pool is hash-partitioned by chunk into blocks, and a pair of blocks forms a tile. Core nodes get separate
    blocks that are not compared with each other, so a huge group with a few non-core nodes produces few tiles. Nodes
    with the same largest pool are compared only there; their equal `elsewhere` keys exclude the pair in other pools.
    """
    in_core = F.col("in_core")
    conditions = {"outer": ~in_core, "inner": in_core}
    block_counts = [
        F.ceil(F.count_if(condition) / block_rows).alias(name)
        for name, condition in conditions.items()
    ]
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    chunk_hash = F.hash("chunk")
    largest_pool = F.max(F.struct("size", "pool")).over(Window.partitionBy("node"))[
        "pool"
    ]
    skip_key = F.when(
        largest_pool != F.col("pool"), F.xxhash64(largest_pool)
    ).otherwise(F.col("node"))
    pool_aggs = *block_counts, F.count("*").alias("size")
    with_sizes = with_group_totals(
        pools,
        "pool",
        *pool_aggs,
        spread_by=["node"],
        refine=lambda totals: totals.filter(n_outer > 0),
    )

    block = F.when(in_core, n_outer + F.pmod(chunk_hash, n_inner)).otherwise(
        F.pmod(chunk_hash, n_outer)
    )
    other_block = F.explode(
        F.sequence(F.lit(0), F.when(in_core, n_outer).otherwise(n_outer + n_inner) - 1)
    )
    replicated = with_sizes.withColumns(
        {"elsewhere": skip_key, "block": block}
    ).withColumn("met", other_block)
    members = F.collect_list(
        F.struct("node", "group", "elsewhere", "chunk", "signature")
    ).alias("members")
    tiles = replicated.groupBy("pool", *_canonical_pair("block", "met")).agg(members)
    return tiles.select(
        F.inline(
            make_batch_udf(
                lambda batch: _find_candidate_chunks(batch, minhash),
                _COMPARISON_REQUESTS_SCHEMA,
            )("members")
        )
    )


def _find_candidate_chunks(
    tiles: pa.Array, minhash: MinHash
) -> list[list[tuple[int, int, int]]]:
    """For each tile, return the distinct (node, group, partner chunk) tuples of its possible cross-group matches."""
    *id_columns, packed_signatures = tiles.flatten().flatten()
    nodes, groups, skip_keys, chunks = (column.to_numpy() for column in id_columns)
    signatures = minhash.unpack(packed_signatures)
    requests = []
    for start, stop in pairwise(lengths_to_offsets(tiles.value_lengths().to_numpy())):
        tile = slice(start, stop)
        needs_comparison = (groups[tile, None] != groups[tile]) & (
            skip_keys[tile, None] != skip_keys[tile]
        )
        is_candidate = needs_comparison & minhash.may_be_similar(
            signatures[tile, None], signatures[tile]
        )
        left_idx, right_idx = np.add(np.nonzero(is_candidate), start)
        requests.append(
            list(
                set(
                    zip(
                        nodes[left_idx].tolist(),
                        groups[left_idx].tolist(),
                        chunks[right_idx].tolist(),
                    )
                )
            )
        )
    return requests


def _find_spanning_edges(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify a tile's candidate pairs by exact Jaccard similarity, skipping pairs that are already connected."""
    shingle_sets = minhash.exact_sets(tile["text"].combine_chunks())
    signatures = minhash.unpack(tile["signature"].combine_chunks())
    nodes = tile["node"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    shingle_mask = np.zeros(sum(map(len, shingle_sets)) + 1, bool)
    edges = []
    for i, shingles in enumerate(shingle_sets):
        is_candidate = minhash.may_be_similar(signatures[i], signatures[:i]) & (
            groups[:i] != groups[i]
        )
        shingle_mask[shingles] = True
        for j in np.flatnonzero(is_candidate):
            if groups[j] != groups[i]:
                intersection_size = np.count_nonzero(shingle_mask[shingle_sets[j]])
                if 100 * intersection_size >= minhash.percent * (
                    len(shingles) + len(shingle_sets[j]) - intersection_size
                ):
                    groups[groups == groups[i]] = groups[j]
                    edges.append({"a": nodes[j], "b": nodes[i]})
        shingle_mask[shingles] = False
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))
