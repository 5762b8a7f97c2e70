"""Deduplicate repeated runs of lines, such as boilerplate and quoted passages, keeping the first occurrence.

Matching runs rather than single lines preserves short lines that repeat by chance, such as a closing brace, while
still removing them when they are part of a longer duplicate.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.llm.batches import make_batch_udf
from wipeledger.llm.columns import MAX_ID, unique_column_name, whole_text, expand_struct
from wipeledger.llm.suffix_array import (
    POSITION_KEY,
    SEQUENCE_KEY,
    SUFFIXES_PER_BLOCK,
    find_longest_previous_factors,
)
from wipeledger.operators.salting import with_group_totals
from wipeledger.session import materialize

MIN_RUN_CHARS = 50

_PADDING = " \t\r"
_RESULT_SCHEMA = "struct<text: string, n_removed_lines: bigint, removed_runs: array<struct<first: bigint, last: bigint>>>"


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_RUN_CHARS,
    suffixes_per_block: int = SUFFIXES_PER_BLOCK,
) -> DataFrame:
    """Remove from `text` every run of lines that has at least `min_chars` characters and an earlier occurrence.

    An occurrence is earlier if it starts in a document with a smaller `doc_id`, or on an earlier line of the same one.
    Lines are trimmed before comparison. Blank lines are ignored when matching and are removed only inside a removed run.
    Adds `n_removed_lines` and `removed_runs`, which holds the zero-based `first` and `last` line of each removed run.
    The suffix array processes only line hashes; the texts are shuffled once, at the end.

    All rows are preserved, even if no text remains; null, empty and duplicate-free texts are unchanged. Null IDs sort
    last, and different texts with the same ID are ordered by hash. Rows with the same ID and text count as one document
    and get the same result. Existing columns with the output names are overwritten.
    """
    repeats = find_longest_previous_factors(
        _find_duplicate_lines(docs), suffixes_per_block
    )
    repeats_by_doc = repeats.groupBy(*SEQUENCE_KEY).agg(
        F.sort_array(F.collect_list(F.array("at", "length"))).alias("repeats")
    )
    joined = docs.select(*_sequence_key_columns(), F.struct("*").alias("row")).join(
        repeats_by_doc, SEQUENCE_KEY, "left"
    )

    def dedup_batch(texts: pa.Array, repeat_lists: pa.Array) -> list[tuple]:
        return [
            _cut(text, repeats, min_chars)
            for text, repeats in zip(texts.to_pylist(), repeat_lists.to_pylist())
        ]

    candidate_text = F.when(F.col("repeats").isNotNull(), whole_text("row.text"))
    temp_col = unique_column_name(docs, "_cut")
    deduped = joined.select(
        "row.*",
        make_batch_udf(dedup_batch, _RESULT_SCHEMA)(candidate_text, "repeats").alias(
            temp_col
        ),
    )
    return expand_struct(
        deduped,
        F.col(temp_col).withField("text", F.coalesce(f"{temp_col}.text", "text")),
    ).drop(temp_col)


def _sequence_key_columns() -> tuple[Column, Column]:
    return F.coalesce("doc_id", F.lit(MAX_ID)).alias("doc"), F.xxhash64("text").alias(
        "variant"
    )


def _find_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Return the position and ID (`symbol`) of each duplicated line. Unique lines cannot be part of a repeated run."""
    trimmed = F.transform(
        F.split(whole_text("text"), "\n"), lambda line: F.btrim(line, F.lit(_PADDING))
    )
    digests = F.transform(
        F.array_remove(trimmed, ""),
        lambda line: F.substring(F.unhex(F.sha2(line, 256)), 1, 16),
    )
    sequences = materialize(
        docs.select(*_sequence_key_columns(), digests.alias("digests"))
    )
    lines = sequences.select(
        *SEQUENCE_KEY, F.posexplode("digests").alias("at", "digest")
    )

    def assign_symbols(groups: DataFrame) -> DataFrame:
        duplicates = groups.filter(F.col("copies") > 1).sortWithinPartitions("digest")
        return duplicates.withColumn("symbol", F.monotonically_increasing_id())

    symbols = with_group_totals(
        lines,
        "digest",
        F.count("*").alias("copies"),
        spread_by=POSITION_KEY,
        refine=assign_symbols,
    )
    return symbols.select(*POSITION_KEY, "symbol").repartition(*SEQUENCE_KEY).distinct()


def _cut(
    text: str | None, repeats: list[list[int]] | None, min_chars: int
) -> tuple[str | None, int, list]:
    """Return the deduplicated text (None if unchanged), the number of removed lines and their ranges."""
    if not repeats:
        return None, 0, []
    lines = text.split("\n")
    line_lengths = {
        line_no: n_chars
        for line_no, line in enumerate(lines)
        if (n_chars := len(line.strip(_PADDING)))
    }
    line_numbers = list(line_lengths)
    char_offsets = [0, *accumulate(line_lengths.values())]
    runs: list[list[int]] = []
    for pos, length in repeats:
        if char_offsets[pos + length] - char_offsets[pos] < min_chars:
            continue
        if runs and pos <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], pos + length)
        else:
            runs.append([pos, pos + length])
    removed_runs = [
        (line_numbers[start], line_numbers[stop - 1]) for start, stop in runs
    ]
    removed_lines = {
        line_no for first, last in removed_runs for line_no in range(first, last + 1)
    }
    deduped_text = "\n".join(
        line for line_no, line in enumerate(lines) if line_no not in removed_lines
    )
    return deduped_text if removed_lines else None, len(removed_lines), removed_runs
