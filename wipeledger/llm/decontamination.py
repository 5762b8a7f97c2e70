"""Detect benchmark contamination in training documents, so that a model is not evaluated on its training data.

One Aho-Corasick automaton indexes all normalized questions and answers, and each document is scanned once, without
a shuffle. The automaton stores consecutive chunks of half the n-gram size, since every n-gram contains a complete
chunk. This makes it a tenth the size of a full n-gram index; the few n-grams around a match are then checked exactly.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.llm.batches import (
    TaskLocal,
    make_batch_udf,
    byte_to_char_indices,
    to_utf8_bytes,
)
from wipeledger.llm.columns import unique_column_name, whole_text, expand_struct
from wipeledger.llm.words import SPLIT_AT_PUNCTUATION
from wipeledger.operators.joins import join_skewed
from wipeledger.operators.sequences import Sum, with_window_measures
from wipeledger.session import materialize

NGRAM_SIZE = 10
# Each task needs about 100 times this much memory for its automaton.
BENCHMARK_BYTES_PER_SCAN = 3 * 2**20

_SPANS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = NGRAM_SIZE,
    bytes_per_scan: int = BENCHMARK_BYTES_PER_SCAN,
) -> DataFrame:
    """Annotate each document with `n_words`, `n_hit`, the matched benchmark `item_ids` and the matching `spans`.

    `benchmark` has an `item_id` and the text columns `fields`, such as a question and an answer. Words are runs of
    ASCII alphanumerics and characters of other scripts, with A-Z lowercased. An n-gram is `window_words` consecutive
    words of one field, or the whole field if it is shorter. A document word is a hit if it is in a matching n-gram.
    A span is a run of consecutive hits, with `start` and `end` as code point offsets into the original `text`.

    The benchmark's size is checked before it is sent to the tasks. If it exceeds `bytes_per_scan`, it is split into
    chunks of that size. Each chunk costs one scan of the documents, and the result is the same.

    Null and empty texts have no words in either input. Duplicate items count once, and items with a null ID produce
    hits but are not listed. All rows are preserved; existing columns with the output names are overwritten.
    """
    items = benchmark.select(
        "item_id", F.explode(F.array(*map(whole_text, fields))).alias("text")
    )
    *prior_chunks, last_chunk = _split_benchmark(items, bytes_per_scan)
    if not prior_chunks:
        return expand_struct(
            docs, _match_benchmark_items(whole_text("text"), last_chunk, window_words)
        )

    keyed = docs.select(
        F.sha2(whole_text("text"), 256).alias("digest"), F.struct("*").alias("doc")
    )
    text = whole_text("doc.text")
    scans = (
        keyed.select(
            "digest", _match_benchmark_items(text, chunk, window_words).alias("found")
        )
        for chunk in prior_chunks
    )
    matches = reduce(
        DataFrame.union, [materialize(scan.filter("found.n_hit > 0")) for scan in scans]
    )
    prior_matches = matches.groupBy("digest").agg(
        F.collect_set("found").alias("earlier")
    )
    joined = join_skewed(
        keyed, prior_matches, ["digest"], "left", spread_by=["doc.doc_id"]
    )
    temp_col = unique_column_name(docs, "_earlier")
    enriched = joined.select("doc.*", F.col("earlier").alias(temp_col))
    return expand_struct(
        enriched,
        _match_benchmark_items(
            whole_text("text"), last_chunk, window_words, F.col(temp_col)
        ),
    ).drop(temp_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows with no benchmark matches, unchanged. `options` are passed to `find_contamination`."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_contamination(wrapped, benchmark, **options)
        .filter(F.col("n_hit") == 0)
        .select("row.*")
    )


def _split_benchmark(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the items into chunks of about `max_bytes`. A chunk may exceed the limit by less than one item."""
    item_bytes = F.octet_length("text") + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items]
    with_offsets = materialize(
        with_window_measures(items, [], ["item_id", "text"], before=Sum(item_bytes))
    )
    starts = range(0, total_bytes, max_bytes)
    return [
        with_offsets.filter(F.col("before").between(start, start + max_bytes - 1)).drop(
            "before"
        )
        for start in starts
    ]


def _match_benchmark_items(
    text: Column,
    items: DataFrame,
    window_words: int,
    prior_matches: Column | None = None,
) -> Column:
    """Match `text` against the benchmark items and merge in any `prior_matches` from other chunks."""
    item_ids_type = f"array<{items.schema['item_id'].dataType.simpleString()}>"
    return_type = f"struct<n_words: bigint, n_hit: bigint, item_ids: {item_ids_type}, spans: {_SPANS_SCHEMA}>"
    rows = [tuple(item) for item in items.collect()]
    matcher = TaskLocal(lambda: _NgramMatcher(rows, window_words))

    def match_batch(texts: pa.Array, prior_batch: pa.Array) -> list[tuple]:
        return list(
            map(matcher.value.inspect, to_utf8_bytes(texts), prior_batch.to_pylist())
        )

    no_matches = F.array().cast(f"array<{return_type}>")
    return make_batch_udf(match_batch, return_type)(
        text,
        no_matches if prior_matches is None else F.coalesce(prior_matches, no_matches),
    )


class _NgramMatcher:
    def __init__(self, items: list[tuple[object, str]], window_words: int):
        self._items_by_window = defaultdict(list)
        self._automaton = ahocorasick.Automaton()
        for item_id, text in set(items):
            if not (words := text.encode().translate(SPLIT_AT_PUNCTUATION).split()):
                continue
            size = min(window_words, len(words))
            for start in range(len(words) - size + 1):
                self._items_by_window[
                    _join_and_pad_words(words[start : start + size])
                ].append(item_id)
            step = size if size == len(words) else (size + 1) // 2
            for start in range(0, len(words) - step + 1, step):
                self._automaton.add_word(
                    _join_and_pad_words(words[start : start + step]), step
                )
        self._automaton.make_automaton()
        self._window_words = window_words

    def inspect(
        self, text: bytes, prior_matches: list[dict]
    ) -> tuple[int, int, list, list[tuple]]:
        normalized = text.translate(SPLIT_AT_PUNCTUATION)
        words = normalized.split()
        matches = list(self._quotes(words))
        for prior in prior_matches:
            matches += [
                (span["first_word"], span["n_words"], prior["item_ids"])
                for span in prior["spans"]
            ]
        if not matches:
            return len(words), 0, [], []
        is_hit = np.zeros(len(words), bool)
        item_ids = set()
        for start, size, matched_ids in matches:
            is_hit[start : start + size] = True
            item_ids.update(matched_ids)
        return (
            len(words),
            int(is_hit.sum()),
            sorted(item_ids - {None}),
            _original_spans(normalized, is_hit),
        )

    def _quotes(self, words: list[bytes]) -> Iterator[tuple[int, int, list]]:
        """Yield (first word index, word count, item IDs) for each matching n-gram."""
        if not self._items_by_window:
            return
        normalized = _join_and_pad_words(words)
        stop = char_offset = 0
        for match_end, n_matched in self._automaton.iter(normalized):
            stop += normalized.count(" ", char_offset, match_end)
            char_offset = match_end
            for size in {n_matched, self._window_words}:
                for start in range(
                    max(stop - size, 0), min(stop - n_matched, len(words) - size) + 1
                ):
                    if item_ids := self._items_by_window.get(
                        _join_and_pad_words(words[start : start + size])
                    ):
                        yield start, size, item_ids


def _join_and_pad_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match. Latin-1 maps each byte to one character."""
    return (b" %b " % b" ".join(words)).decode("latin-1")


def _original_spans(
    normalized: bytes, is_hit: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Return (start, end, first_word, n_words) for each run of hits. Normalization preserves byte offsets."""
    word_starts, word_ends = _find_true_runs(
        np.frombuffer(normalized, np.uint8) != ord(" ")
    )
    starts, stops = _find_true_runs(is_hit)
    char_indices = byte_to_char_indices(normalized)
    return list(
        zip(
            char_indices[word_starts[starts]],
            char_indices[word_ends[stops - 1] - 1] + 1,
            starts,
            stops - starts,
        )
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
