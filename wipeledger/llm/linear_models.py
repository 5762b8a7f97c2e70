"""Shared utilities for the text classifiers: bounded training samples, hashed sparse features and scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.llm.batches import TaskLocal, make_batch_udf, from_lists, to_list_array
from wipeledger.llm.columns import whole_text
from wipeledger.llm.words import count_by_row
from wipeledger.session import materialize, get_parallelism

FEATURE_BITS = 22
NUM_FEATURES = 2**FEATURE_BITS

_SPARSE_VECTOR_SCHEMA = "struct<indices: array<int>, values: array<float>>"


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the row count and total text size of a training sample.

    Texts larger than `bytes_per_text` are excluded so that a single text cannot use up the byte budget.
    """

    rows: int = 10_000
    text_bytes: int = 32 * 2**20
    bytes_per_text: int = 4 * 2**20


class Example(NamedTuple):
    """One labelled sparse vector."""

    indices: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class SparseRows:
    """A batch of sparse vectors in compressed sparse row (CSR) format."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def count(
        cls, hashed_features: list[tuple[np.ndarray, np.ndarray]], row_count: int
    ) -> Self:
        """Count feature occurrences per row from pairs of row indices and 64-bit hashes."""
        rows, hashes = map(np.concatenate, zip(*hashed_features))
        return cls(*count_by_row(rows, hashes >> (64 - FEATURE_BITS), row_count))

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> Self:
        (indices, offsets), (values, _) = map(from_lists, vectors.flatten())
        return cls(indices, values, offsets)

    def to_arrow(self) -> pa.StructArray:
        columns = self.indices.astype(np.int32), self.values.astype(np.float32)
        return pa.StructArray.from_arrays(
            [to_list_array(column, self.offsets) for column in columns],
            ["indices", "values"],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, np.diff(self.offsets))

    def sum_by_row(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.per_entry(np.arange(len(self))), entry_values, len(self)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.sum_by_row(weights[self.indices] * self.values)


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression on hashed features, with at most NUM_FEATURES weights regardless of training set size."""

    featurise: Callable[[pa.Array], SparseRows]
    indices: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text_col: str = "text") -> Column:
        """Return the probability of label 1 for the full text in `text_col`. Null or empty texts use only the bias."""
        dense_weights = TaskLocal(
            lambda: np.bincount(self.indices, self.weights, NUM_FEATURES).astype(
                np.float32
            )
        )

        def score_texts(texts: pa.Array) -> np.ndarray:
            return sigmoid(self.featurise(texts).dot(dense_weights.value) + self.bias)

        return make_batch_udf(score_texts, "double")(whole_text(text_col))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def sample_training_data(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample untruncated (`text`, `label`) rows by hash, within `limits`. `lot` is a deterministic sort key.

    `labels` has `doc_id` and a `label` of 0 or 1. Other labels and null ids are ignored, and conflicting labels for a
    document resolve to 1. Examples are deduplicated. Only the sampled ids are broadcast, so the corpus is not shuffled.
    """
    valid_labels = labels.filter(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        limits.rows
    )
    labelled = docs.select("doc_id", whole_text("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    hashed = labelled.select(F.xxhash64("text", "label").alias("lot"), "text", "label")
    deduplicated = materialize(
        hashed.dropDuplicates(["lot"]).repartition(
            get_parallelism(docs.sparkSession), "lot"
        )
    )
    sample = deduplicated.filter(
        F.octet_length("text") <= min(limits.bytes_per_text, limits.text_bytes)
    )
    sizes = (
        sample.select("lot", F.octet_length("text").alias("size"))
        .orderBy("lot")
        .limit(limits.rows)
        .toArrow()
    )
    selected_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= limits.text_bytes
    ]
    return (
        sample.filter(F.col("lot") <= int(selected_hashes[-1]))
        if len(selected_hashes)
        else sample.limit(0)
    )


def collect_examples(
    sample: DataFrame,
    featurise: Callable[..., SparseRows],
    columns: Sequence[str] = ("text",),
) -> list[Example]:
    """Featurise the sample's `columns` on the executors and collect the examples to the driver, sorted by `lot`."""
    vector = make_batch_udf(
        lambda *texts: featurise(*texts).to_arrow(), _SPARSE_VECTOR_SCHEMA
    )(*columns)
    examples = {}
    for batch in (
        sample.select("lot", "label", vector.alias("vector")).toArrow().to_batches()
    ):
        rows = SparseRows.from_arrow(batch["vector"])
        indices, values = (
            np.split(column, rows.offsets[1:-1])
            for column in (rows.indices, rows.values)
        )
        examples.update(
            zip(
                batch["lot"].to_pylist(),
                map(Example, indices, values, batch["label"].to_pylist()),
            )
        )
    return [examples[sort_key] for sort_key in sorted(examples)]
