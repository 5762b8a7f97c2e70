"""A toxicity classifier that mitigates identity term bias.

Abusive text often names its target, so a naive classifier learns that identity terms are toxic. To counter this,
each labelled sentence with an identity term is paired with the same sentence about another group, and the squared
difference of the two logits is added to the loss. This is the counterfactual logit pairing of Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness" (2019).
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wipeledger.llm.batches import make_batch_udf, to_utf8_bytes
from wipeledger.llm.linear_models import (
    NUM_FEATURES,
    Example,
    SampleLimits,
    SparseRows,
    TextClassifier,
    collect_examples,
    sigmoid,
    sample_training_data,
)
from wipeledger.llm.words import SPLIT_AT_PUNCTUATION, Words, splitmix64_mix

TOXICITY_THRESHOLD = 0.5
STEM_BYTES = (4, 5, 6, 7)
MAX_TERM_FREQUENCY = 3
# Training converges when every projected gradient component is below this fraction of one example's gradient.
TOLERANCE = 0.02

# Neutral English identity terms. Terms in the same tuple are grammatically interchangeable.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "latinos",
        "mexicans",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)


@dataclass(frozen=True)
class RegularizationConfig:
    """Penalties added to the logistic loss, in units of one example's loss.

    `counterfactual` scales the squared logit difference of each pair. A feature gets a weight only if the z-score of
    its association with toxic texts exceeds `evidence`. `l1` is the L1 penalty at that threshold, and the penalty
    decreases as the z-score grows.
    """

    counterfactual: float = 1.0
    evidence: float = 3.0
    l1: float = 1.5
    l2: float = 0.05


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    penalties: RegularizationConfig = RegularizationConfig(),
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> TextClassifier:
    """Train the classifier on a sample, limited by `bound`, of the documents in `labels` (doc_id, label).

    Weights are non-negative and features are not length-normalised, so surrounding benign text cannot dilute an
    insult. `identity_terms` must be lowercase, in groups of at least two. Training is deterministic regardless of
    row order and partitioning. With no training examples, every text scores 0.5.
    """
    sample_df = sample_training_data(docs, labels, bound)
    return _fit(
        collect_examples(sample_df, term_features),
        _compute_counterfactual_differences(sample_df, identity_terms),
        penalties,
    )


def term_features(texts: pa.Array) -> SparseRows:
    """Count words and word prefixes per text, capped at MAX_TERM_FREQUENCY. Prefixes match inflected insults."""
    words = Words(to_utf8_bytes(pc.utf8_lower(texts)), SPLIT_AT_PUNCTUATION)
    terms = [(words.rows, words.hashes())]
    for stem_length in STEM_BYTES:
        has_stem = words.lengths >= stem_length
        terms.append(
            (words.rows[has_stem], splitmix64_mix(words.hashes(stem_length)[has_stem]))
        )
    counts = SparseRows.count(terms, len(texts))
    return replace(counts, values=np.minimum(counts.values, MAX_TERM_FREQUENCY))


def build_counterfactual_pairs(
    docs: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each distinct lowercased `sentence` containing identity terms with a `counterfactual` that swaps them."""
    substitutes = {
        term: [other for other in terms if other != term]
        for terms in identity_terms
        for term in terms
    }
    term_pattern = re.compile(
        rf"\b(?:{'|'.join(map(re.escape, sorted(substitutes, key=len, reverse=True))) or '(?!)'})\b"
    )

    def swap_identity_terms(sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())
        return term_pattern.sub(
            lambda match: substitutes[match[0]][
                sentence_hash % len(substitutes[match[0]])
            ],
            sentence,
        )

    sentences_df = docs.select(
        F.explode(F.split(F.lower("text"), r"(?<=[.!?])\s+|\n")).alias("sentence")
    )
    swapped = make_batch_udf(
        lambda batch: list(map(swap_identity_terms, batch.to_pylist())), "string"
    )("sentence")
    return (
        sentences_df.filter(F.col("sentence").rlike(term_pattern.pattern))
        .distinct()
        .withColumn("counterfactual", swapped)
    )


def _compute_counterfactual_differences(
    sample_df: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> list[Example]:
    """Return each sentence's feature vector minus that of its counterfactual."""

    def subtract_features(sentences: pa.Array, counterfactuals: pa.Array) -> SparseRows:
        original = term_features(sentences)
        swapped = term_features(counterfactuals)
        entry_keys = [
            matrix.per_entry(np.arange(len(matrix))) * NUM_FEATURES + matrix.indices
            for matrix in (original, swapped)
        ]
        keys, inverse_indices = np.unique(
            np.concatenate(entry_keys), return_inverse=True
        )
        deltas = np.bincount(
            inverse_indices, np.concatenate([original.values, -swapped.values])
        )
        changed_keys = keys[deltas != 0]
        offsets = np.searchsorted(
            changed_keys, np.arange(len(sentences) + 1) * NUM_FEATURES
        )
        return SparseRows(changed_keys % NUM_FEATURES, deltas[deltas != 0], offsets)

    pairs_df = build_counterfactual_pairs(sample_df, identity_terms).withColumns(
        {"lot": F.xxhash64("sentence"), "label": F.lit(0)}
    )
    return collect_examples(pairs_df, subtract_features, ("sentence", "counterfactual"))


def _select_toxic_features(
    examples: list[Example], min_z_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that are significantly overrepresented in toxic texts, and their z-scores."""
    counts = np.zeros((2, NUM_FEATURES), np.int32)
    for example in examples:
        counts[example.label, example.indices] += 1
    base_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
    candidates = np.flatnonzero(counts[1] > 1)
    toxic_counts = counts[1, candidates]
    total_counts = counts[:, candidates].sum(axis=0)
    z_scores = (toxic_counts - base_rate * total_counts) / np.sqrt(
        total_counts * base_rate * (1 - base_rate)
    )
    return candidates[z_scores > min_z_score], z_scores[z_scores > min_z_score]


def _project_features(examples: list[Example], features: np.ndarray) -> SparseRows:
    """Project the examples onto `features`, reindexed from 0."""
    index_map = np.full(NUM_FEATURES, -1, np.int32)
    index_map[features] = np.arange(len(features))
    indices, values = [index_map[:0]], [np.zeros(0)]
    for example in examples:
        mapped_indices = index_map[example.indices]
        indices.append(mapped_indices[mapped_indices >= 0])
        values.append(example.values[mapped_indices >= 0])
    return SparseRows(
        np.concatenate(indices),
        np.concatenate(values),
        np.cumsum(list(map(len, indices))),
    )


def _fit(
    examples: list[Example], differences: list[Example], penalties: RegularizationConfig
) -> TextClassifier:
    """Minimise the penalised loss with accelerated projected gradient descent. The last model parameter is the bias."""
    features, z_scores = _select_toxic_features(examples, penalties.evidence)
    feature_matrix = _project_features(examples, features)
    diff_matrix = _project_features(differences, features)
    labels = np.array([example.label for example in examples])
    l1 = penalties.l1 * (penalties.evidence / z_scores) ** 2

    def transpose_dot(matrix: SparseRows, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            matrix.indices, matrix.per_entry(row_weights) * matrix.values, len(features)
        )

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        errors = sigmoid(feature_matrix.dot(weights) + bias) - labels
        pairing_gradient = (
            2
            * penalties.counterfactual
            * transpose_dot(diff_matrix, diff_matrix.dot(weights))
        )
        return np.append(
            transpose_dot(feature_matrix, errors)
            + pairing_gradient
            + l1
            + penalties.l2 * weights,
            errors.sum(),
        )

    # Row sums of an upper bound on the Hessian give per-parameter step sizes that cannot overshoot.
    example_curvature = (feature_matrix.sum_by_row(feature_matrix.values) + 1) / 4
    abs_diff_matrix = replace(diff_matrix, values=abs(diff_matrix.values))
    pairing_curvature = (
        2
        * penalties.counterfactual
        * transpose_dot(abs_diff_matrix, diff_matrix.sum_by_row(abs_diff_matrix.values))
    )
    curvature = np.append(
        transpose_dot(feature_matrix, example_curvature)
        + pairing_curvature
        + penalties.l2,
        example_curvature.sum() + 1,
    )
    lower_bounds = np.append(np.zeros(len(features)), -np.inf)
    params = lookahead = np.zeros(len(features) + 1)
    for step in count():
        next_params = np.maximum(
            lookahead - compute_gradient(lookahead[:-1], lookahead[-1]) / curvature,
            lower_bounds,
        )
        if abs((next_params - lookahead) * curvature).max() < TOLERANCE:
            return TextClassifier(
                term_features, features, next_params[:-1], float(next_params[-1])
            )
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
