"""Build a distributed suffix array over symbol sequences and find repeats using its LCP intervals.

A suffix is identified by POSITION_KEY: a sequence (`doc`, `variant`) and an offset `at` within it. Positions are
ordered by these columns. A gap in the offsets ends a segment, and each suffix extends to the end of its segment.

1. Prefix doubling ranks all suffixes by their first 8 symbols, then 16, 32, ..., each time sorting pairs of
   previous ranks. Fully ranked segments are excluded from later passes, which keeps those passes small.
2. The longest common prefix (LCP) of adjacent suffixes is computed by walking the same passes in reverse.
3. Suffixes with a common prefix form an interval of the array, in which all but the earliest repeat that prefix.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wipeledger.operators.salting import SALT, with_group_totals
from wipeledger.operators.sequences import lag_non_null, row_index, with_window_measures
from wipeledger.session import materialize

SEQUENCE_KEY = ["doc", "variant"]
POSITION_KEY = [*SEQUENCE_KEY, "at"]
INITIAL_PREFIX_LENGTH = 8
SUFFIXES_PER_BLOCK = 2**12
BLOCKS_PER_MERGE = 2**7

_END_SENTINEL = -1


def find_longest_previous_factors(
    symbols_df: DataFrame, suffixes_per_block: int = SUFFIXES_PER_BLOCK
) -> DataFrame:
    """Return, per position, the `length` of the longest substring starting there and also at an earlier position.

    `symbols_df` has one row per POSITION_KEY and a non-negative `symbol`. Positions with no earlier match are
    omitted. The result is partitioned by SEQUENCE_KEY.
    """
    suffixes_df, pass_keys = _rank_by_prefix_doubling(symbols_df)
    suffix_array_df = materialize(_build_suffix_array(suffixes_df))
    num_slots, max_matching_passes = suffix_array_df.agg(
        F.count("*"), F.max("agreed")
    ).first()
    lcp_df = _with_lcp(suffix_array_df, pass_keys[: max_matching_passes or 1])
    first_occurrences_df = _find_repeats_in_lcp_intervals(
        lcp_df, num_slots, suffixes_per_block
    )
    # Duplicate suffixes match in full, and the full length is an upper bound for first occurrences.
    lengths_df = suffixes_df.select(
        *POSITION_KEY, F.col("remaining").alias("length")
    ).unionByName(first_occurrences_df)
    min_lengths_df = (
        lengths_df.repartition(*SEQUENCE_KEY)
        .groupBy(*POSITION_KEY)
        .agg(F.min("length").alias("length"))
    )
    return min_lengths_df.filter(F.col("length") > 0)


def _rank_by_prefix_doubling(
    symbols_df: DataFrame,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the suffixes with their `ranks`, and a DataFrame of sort `key`s for each pass.

    A suffix gets one rank per pass that covers more of it. Ordering by the `ranks` array orders the suffixes.
    """
    segment_window = Window.partitionBy(*SEQUENCE_KEY, "stretch")

    def with_sort_key(df: DataFrame, offsets: range) -> DataFrame:
        lead_ranks = [
            F.lead("rank", offset, _END_SENTINEL).over(segment_window.orderBy("at"))
            for offset in offsets
        ]
        return materialize(
            df.withColumn("key", F.array("rank", *lead_ranks)).drop("rank", SALT)
        )

    row_number = F.row_number().over(Window.partitionBy(*SEQUENCE_KEY).orderBy("at"))
    df = symbols_df.select(
        *POSITION_KEY,
        F.col("symbol").alias("rank"),
        (F.col("at") - row_number).alias("stretch"),
    )
    sizes = {
        "size": F.count("*").over(segment_window),
        "remaining": F.max("at").over(segment_window) - F.col("at") + 1,
    }
    pending_df = with_sort_key(
        df.withColumns(sizes | {"ranks": F.array().cast("array<bigint>")}),
        range(1, INITIAL_PREFIX_LENGTH),
    )
    max_segment_length = pending_df.agg(F.max("size")).first()[0] or 1

    pass_keys = []
    finished_dfs = []
    ranked_length = 0
    prefix_length = INITIAL_PREFIX_LENGTH
    while ranked_length < max_segment_length:
        pass_keys.append(pending_df.select(*POSITION_KEY, "key"))
        ranked_df = with_group_totals(
            pending_df, "key", spread_by=POSITION_KEY, refine=_rank_by_key
        )
        ranks = F.when(
            F.col("remaining") > ranked_length, F.array_append("ranks", F.col("rank"))
        ).otherwise(F.col("ranks"))
        df = with_sort_key(
            ranked_df.withColumn("ranks", ranks),
            range(prefix_length, prefix_length + 1),
        )
        finished_dfs.append(
            df.filter(F.col("size") <= prefix_length).select(
                *POSITION_KEY, "remaining", "ranks"
            )
        )
        pending_df = df.filter(F.col("size") > prefix_length)
        ranked_length = prefix_length
        prefix_length = 2 * prefix_length
    return reduce(DataFrame.union, finished_dfs), pass_keys


def _rank_by_key(keys: DataFrame) -> DataFrame:
    """Assign ranks in ascending key order. Allowing gaps avoids counting the rows in other partitions."""
    sorted_df = keys.repartitionByRange("key").sortWithinPartitions("key")
    return sorted_df.withColumn("rank", F.monotonically_increasing_id())


def _build_suffix_array(suffixes_df: DataFrame) -> DataFrame:
    """Return the array index (`slot`) and earliest position (`place`) of each distinct suffix.

    `before` is the position in the previous slot, and `agreed` is the number of passes that ranked the two equally.
    """
    distinct_df = suffixes_df.groupBy("ranks").agg(
        F.min(F.struct(*POSITION_KEY)).alias("place")
    )
    indexed_df = with_window_measures(
        distinct_df,
        [],
        ["ranks"],
        slot=row_index(),
        previous=lag_non_null(F.struct("ranks", "place")),
    )
    matching_passes = _common_prefix_length(F.col("ranks"), F.col("previous.ranks"))
    return indexed_df.select(
        "slot",
        "place",
        F.col("previous.place").alias("before"),
        matching_passes.alias("agreed"),
    )


def _with_lcp(suffix_array_df: DataFrame, pass_keys: list[DataFrame]) -> DataFrame:
    """Return each `slot` with its position and `lcp`, the length of its common prefix with the previous slot.

    Adjacent suffixes that match in n passes share at least the n-th pass's prefix length, but less than twice that.
    The exact LCP is found by looking up the keys of passes n down to 1, each just past the prefix matched so far.
    """
    matching_passes = F.col("agreed")
    pairs_df = suffix_array_df.withColumn(
        "lcp",
        F.when(matching_passes == 0, 0)
        .otherwise(INITIAL_PREFIX_LENGTH * F.pow(2, matching_passes - 1))
        .cast("int"),
    )
    refined_df = pairs_df.limit(0)
    for pass_number, keys_df in reversed(list(enumerate(pass_keys, 1))):
        refined_df = refined_df.union(
            pairs_df.filter(F.greatest(matching_passes, F.lit(1)) == pass_number)
        )
        for side in ("place", "before"):
            shifted_df = refined_df.select("*", f"{side}.*").withColumn(
                "at", F.col("at") + F.col("lcp")
            )
            refined_df = (
                shifted_df.join(keys_df, POSITION_KEY, "left")
                .withColumnRenamed("key", f"{side}_key")
                .drop(*POSITION_KEY)
            )
        symbols_per_rank = (
            INITIAL_PREFIX_LENGTH * 2 ** (pass_number - 2) if pass_number > 1 else 1
        )
        lcp_increment = symbols_per_rank * _common_prefix_length(
            F.col("place_key"), F.col("before_key")
        )
        refined_df = refined_df.withColumn("lcp", F.col("lcp") + lcp_increment).select(
            *pairs_df.columns
        )
    return refined_df.select("slot", "place.*", "lcp")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays, or 0 if either is null."""
    matches = F.array_append(
        F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
    )
    return F.zeroifnull(F.array_position(matches, False) - 1).cast("int")


def _find_repeats_in_lcp_intervals(
    lcp_df: DataFrame, num_slots: int, suffixes_per_block: int
) -> DataFrame:
    """Return the `length` of the longest prefix that each suffix array entry shares with an earlier position.

    Each block of slots resolves the intervals it contains. If an interval reaches a block boundary, only its earliest
    suffix stays open, so each round of merging into larger blocks handles few rows regardless of the interval's size.
    """
    resolved_dfs = []
    unresolved_df = lcp_df.withColumn("length", F.lit(0))
    for merge_level in count():
        block_size = suffixes_per_block * BLOCKS_PER_MERGE**merge_level
        schema = unresolved_df.withColumn("is_open", F.lit(True)).schema.toNullable()
        merged_df = unresolved_df.groupBy(
            F.expr(f"slot div {block_size}")
        ).applyInArrow(_resolve_block_intervals, schema)
        if block_size >= num_slots:
            return reduce(DataFrame.union, [*resolved_dfs, merged_df]).select(
                *POSITION_KEY, "length"
            )
        merged_df = materialize(merged_df)
        resolved_dfs.append(merged_df.filter(~F.col("is_open")))
        unresolved_df = merged_df.filter("is_open").drop("is_open")


def _resolve_block_intervals(block: pa.Table) -> pa.Table:
    """Resolve a block's LCP intervals, innermost first, and recompute `lcp` between consecutive open rows."""
    block = block.sort_by("slot")
    lcps = block["lcp"].to_numpy().copy()
    lengths = block["length"].to_numpy().tolist()
    positions = list(
        zip(*(block[column].to_numpy().tolist() for column in POSITION_KEY))
    )
    interval_stack: list[tuple[int, int]] = []
    for earliest, next_lcp in enumerate([*lcps[1:].tolist(), 0]):
        while interval_stack and interval_stack[-1][0] >= next_lcp:
            interval_lcp, other = interval_stack.pop()
            earliest, later = (
                (other, earliest)
                if positions[other] < positions[earliest]
                else (earliest, other)
            )
            lengths[later] = max(lengths[later], interval_lcp)
        interval_stack.append((next_lcp, earliest))

    left_boundary_lcps = np.minimum.accumulate(lcps)
    right_boundary_lcps = np.minimum.accumulate(np.append(lcps[1:], np.inf)[::-1])[::-1]
    is_open = np.maximum(left_boundary_lcps, right_boundary_lcps) > lengths
    lcps[is_open] = np.minimum.reduceat(
        lcps, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    results = {"lcp": lcps, "length": pa.array(lengths, pa.int32()), "is_open": is_open}
    return pa.table({name: block[name] for name in ["slot", *POSITION_KEY]} | results)
