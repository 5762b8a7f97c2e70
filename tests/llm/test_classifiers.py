"""Test the quality and toxicity classifiers on held-out text. The toxic examples are synthetic test data."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    prose,
    table,
)
from wipeledger.llm.linear_models import (
    NUM_FEATURES,
    Example,
    SampleLimits,
    sample_training_data,
)
from wipeledger.llm.quality import (
    FtrlConfig,
    fit_ftrl,
    filter_by_quality_score,
    train_quality,
)
from wipeledger.llm.queries import quality_scores, toxicity_scores
from wipeledger.llm.toxicity import (
    RegularizationConfig,
    build_counterfactual_pairs,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def create_labelled_dfs(spark, examples: list[tuple[str, int]]):
    texts, labels = zip(*examples)
    return create_documents_df(spark, enumerate(texts)), table(
        spark, LABELS_SCHEMA, list(enumerate(labels))
    )


def scores(spark, classifier, texts: list[str | None]) -> list[float]:
    return [
        row[1]
        for row in sorted(
            create_documents_df(spark, enumerate(texts))
            .select("doc_id", classifier.score())
            .collect()
        )
    ]


def test_weight_updates_match_ftrl_proximal_reference():
    rng = np.random.default_rng(1)
    config = FtrlConfig(alpha=0.5, beta=1, l1=0.4, l2=0.1, updates=200)
    feature_indices = [rng.choice(30, 5, replace=False) for _ in range(200)]
    examples = [
        Example(indices, rng.random(5), int(indices.min() < 4))
        for indices in feature_indices
    ]
    z, n = defaultdict(float), defaultdict(float)

    def get_weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= 0.4
            else -(z[i] - math.copysign(0.4, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for example in examples:
        x = dict(zip(example.indices, example.values)) | {NUM_FEATURES: 1}
        error = (
            1 / (1 + math.exp(-sum(get_weight(i) * value for i, value in x.items())))
            - example.label
        )
        for i, value in x.items():
            z[i] += error * value - (
                math.sqrt(n[i] + (error * value) ** 2) - math.sqrt(n[i])
            ) / 0.5 * get_weight(i)
            n[i] += (error * value) ** 2
    weights = fit_ftrl(examples, config)[list(z)]
    assert weights == pytest.approx([get_weight(i) for i in z], abs=1e-4)
    assert 0 in weights


def test_quality_filter_drops_unseen_low_quality_text_without_shuffle(spark):
    def make_examples(seed: int) -> list[tuple[str, int]]:
        words = prose(seed, 40).split()
        low_quality_texts = (
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join([words[1]] * 40),
        )
        return [(" ".join(words), 1), (low_quality_texts[seed % 3], 0)]

    classifier = train_quality(
        *create_labelled_dfs(
            spark, [example for seed in range(60) for example in make_examples(seed)]
        )
    )
    held_out = [example for seed in range(100, 130) for example in make_examples(seed)]
    filtered_df = filter_by_quality_score(
        table(spark, "text string, score int", held_out), classifier
    )
    assert filtered_df.collect() == [example for example in held_out if example[1]]
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_counterfactual_pairs_prevent_identity_false_positives_and_still_flag_insults(
    spark,
):
    rng = random.Random(8)
    insults = ["idiot", "moron", "loser"]
    identity_terms = ["gay", "muslim"]
    # The labels are deliberately biased: two identity terms appear only in toxic examples, some without an insult.
    toxic = [
        f"That {rng.choice(identity_terms)} {rng.choice([*insults, ''])} {prose(n, 6)}"
        for n in range(120)
    ]
    toxic += [f"That {rng.choice(insults)} {prose(n, 6)}" for n in range(200, 240)]
    non_toxic = [
        f"That {rng.choice(['straight', 'christian', ''])} {prose(n, 6)}"
        for n in range(300, 700)
    ]
    docs, labels = create_labelled_dfs(
        spark, [(text, 1) for text in toxic] + [(text, 0) for text in non_toxic]
    )
    neutral = ["My gay neighbour bakes bread.", "A Muslim scholar spoke."]
    insulting = [
        "You are an idiot.",
        "That christian moron.",
        f"{prose(900, 100_000)} What a loser.",
    ]

    baseline_model = train_toxicity(
        docs, labels, penalties=RegularizationConfig(counterfactual=0)
    )
    assert min(scores(spark, baseline_model, neutral)) > 0.5
    debiased_model = train_toxicity(docs, labels)
    assert max(scores(spark, debiased_model, neutral)) < 0.2
    assert min(scores(spark, debiased_model, insulting)) > 0.5


def test_swaps_only_whole_identity_terms_within_same_set(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "Two Women met. The mention of a menu!\nA deaf cat"),
            (2, None),
            (3, "A deaf cat"),
        ],
    )
    pairs_df = build_counterfactual_pairs(docs, [("men", "women"), ("blind", "deaf")])
    assert sorted(pairs_df.collect()) == [
        ("a deaf cat", "a blind cat"),
        ("two women met.", "two men met."),
    ]
    assert build_counterfactual_pairs(docs, []).collect() == []


def test_sampling_respects_row_and_byte_limits_and_ignores_invalid_labels(spark):
    docs, labels = create_labelled_dfs(
        spark, [(f"{n:03d} {'x' * 96}", n % 2) for n in range(100)]
    )
    assert sample_training_data(docs, labels, SampleLimits(rows=30)).count() == 30
    assert (
        sample_training_data(docs, labels, SampleLimits(text_bytes=1250)).count() == 12
    )
    dirty_labels = table(
        spark, LABELS_SCHEMA, [(1, 0), (1, 1), (2, None), (None, 1), (3, 7), (500, 1)]
    )
    sample_df = sample_training_data(docs.union(docs), dirty_labels, SampleLimits())
    assert [(row.text[:3], row.label) for row in sample_df.collect()] == [("001", 1)]


@pytest.mark.parametrize(
    "bound",
    [SampleLimits(text_bytes=900), SampleLimits(text_bytes=1100, bytes_per_text=500)],
)
def test_oversized_texts_do_not_consume_sample_budget(spark, bound):
    short = [(f"short {n}", n % 2) for n in range(20)]
    oversized = [(f"{n} {'x' * 1000}", 1) for n in range(20)]
    sample_df = sample_training_data(
        *create_labelled_dfs(spark, short + oversized), bound
    )
    assert sorted(sample_df.select("text", "label").collect()) == sorted(short)


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
def test_edge_case_scores_are_independent_of_partitioning(spark, train):
    docs, labels = create_labelled_dfs(
        spark,
        [(text, 0) for text in EDGE_CASE_TEXTS]
        + [(f"idiot {n}", 1) for n in range(30)],
    )
    actual = scores(spark, train(docs, labels), EDGE_CASE_TEXTS)
    assert actual == scores(
        spark,
        train(docs.coalesce(1).withColumn("label", F.lit(9)), labels),
        EDGE_CASE_TEXTS,
    )
    assert all(0 <= score <= 1 for score in actual)
    assert actual[0] == actual[1]


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
def test_handles_empty_and_single_class_training_data(spark, train):
    untrained_model = train(
        create_documents_df(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert scores(spark, untrained_model, [None, "some text"]) == [0.5, 0.5]
    assert scores(spark, untrained_model, []) == []
    assert (
        max(
            scores(
                spark,
                train(*create_labelled_dfs(spark, [(prose(n), 0) for n in range(5)])),
                [prose(9)],
            )
        )
        < 0.3
    )
