"""Text quality classifier: a logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

import math
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wipeledger.llm.batches import to_utf8_bytes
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
from wipeledger.llm.words import SPLIT_AT_WHITESPACE, Words, splitmix64_mix

# Set below 0.5 because dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3
NGRAM_SIZES = (1, 2)

_CHAR_CLASSES = {
    b"A": string.ascii_uppercase.encode(),
    b"a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    b"0": string.digits.encode(),
    b" ": string.whitespace.encode(),
}
_BYTE_TO_CHAR_CLASS = bytes.maketrans(
    b"".join(_CHAR_CLASSES.values()),
    b"".join(char_class * len(chars) for char_class, chars in _CHAR_CLASSES.items()),
)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate, smoothing, L1/L2 penalties and update count (rounded up to full epochs)."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01
    updates: int = 15_000


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    settings: FtrlConfig = FtrlConfig(),
) -> TextClassifier:
    """Fit the classifier on a sample of the documents in `labels` (doc_id, label), limited by `bound`.

    The model does not depend on row order or partitioning. With no training examples, every text scores 0.5.
    """
    examples = collect_examples(
        sample_training_data(docs, labels, bound), ngram_features
    )
    weights = fit_ftrl(examples, settings)
    nonzero_indices = np.flatnonzero(weights[:NUM_FEATURES])
    return TextClassifier(
        ngram_features,
        nonzero_indices,
        weights[nonzero_indices],
        float(weights[NUM_FEATURES]),
    )


def filter_by_quality_score(
    docs: DataFrame, classifier: TextClassifier, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the original rows whose `text` scores at least `threshold`. Null and empty texts get the same score."""
    return docs.filter(classifier.score() >= threshold)


def ngram_features(texts: pa.Array) -> SparseRows:
    """Build L2-normalised feature vectors from each text's word n-grams and word-shape n-grams.

    A shape encodes only a word's character classes ("Well," becomes "Aa,") and whether it repeats the previous word.
    This lets patterns of capitalisation, symbols and repetition generalise to words not seen in training.
    """
    text_bytes = to_utf8_bytes(texts)
    words = Words(text_bytes, SPLIT_AT_WHITESPACE)
    word_hashes = words.hashes()
    is_repeat = np.zeros(len(word_hashes), np.uint64)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    shape_hashes = splitmix64_mix(
        Words(list(map(_text_shape, text_bytes)), _BYTE_TO_CHAR_CLASS).hashes()
        + is_repeat
    )
    ngrams = [
        words.ngram_hashes(hashes, size)
        for hashes in (word_hashes, shape_hashes)
        for size in NGRAM_SIZES
    ]
    counts = SparseRows.count(ngrams, len(texts))
    return replace(
        counts,
        values=np.sqrt(
            counts.values / counts.per_entry(counts.sum_by_row(counts.values))
        ),
    )


def _text_shape(text: bytes) -> bytes:
    """Collapse each run of characters of the same class into a single byte."""
    char_classes = np.frombuffer(b" " + text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    return char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes()


def fit_ftrl(examples: list[Example], settings: FtrlConfig) -> np.ndarray:
    """Fit the weights with one update per example per epoch. The last weight is the bias."""
    z, n = np.zeros((2, NUM_FEATURES + 1), np.float32)

    def compute_weights(z_i: np.ndarray, n_i: np.ndarray) -> np.ndarray:
        soft_thresholded = z_i - np.clip(z_i, -settings.l1, settings.l1)
        return -soft_thresholded / (
            (settings.beta + np.sqrt(n_i)) / settings.alpha + settings.l2
        )

    for example in examples * math.ceil(settings.updates / max(len(examples), 1)):
        indices = np.append(example.indices, NUM_FEATURES)
        values = np.append(example.values, 1)
        z_i, n_i = z[indices], n[indices]
        weights = compute_weights(z_i, n_i)
        gradient = (sigmoid((weights * values).sum()) - example.label) * values
        new_n_i = n_i + gradient**2
        z[indices] = (
            z_i
            + gradient
            - (np.sqrt(new_n_i) - np.sqrt(n_i)) / settings.alpha * weights
        )
        n[indices] = new_n_i
    return compute_weights(z, n)
