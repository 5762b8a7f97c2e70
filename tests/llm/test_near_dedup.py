"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_near_duplicates,
    prose,
    table,
)
from wipeledger.llm import near_dedup
from wipeledger.llm.minhash import MinHash
from wipeledger.llm.near_dedup import (
    TilingConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from wipeledger.llm.queries import near_duplicate_groups


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def make_borderline_texts() -> dict[int, str | None]:
    """Build a large group straddling the similarity threshold, a long edit chain and many texts sharing a passage."""
    rng, chain = random.Random(7), [prose(2, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    group = [
        apply_random_edits(prose(1, 100), rng.randint(0, 7), rng) for _ in range(150)
    ]
    shared_prefix_texts = [
        f"{prose(3, 70)} {prose(100 + n // 2, 12)} {n}" for n in range(60)
    ]
    threshold_texts = [
        "a b c d e f",
        "a b c d e",
        "A  B\tC d e",
        "one",
        "ONE",
        "one two",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *group,
        *shared_prefix_texts,
        *threshold_texts,
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def collect_components(df) -> dict[int, tuple]:
    return {
        row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in df.collect()
    }


@pytest.mark.parametrize(
    "words, tiling",
    [
        (2, TilingConfig(block_rows=8, chunk_bytes=6000, crowd_rows=8)),
        (5, TilingConfig()),
    ],
)
def test_borderline_groups_match_reference_for_any_tiling(spark, words, tiling):
    texts = make_borderline_texts()
    result_df = find_near_duplicates(
        create_documents_df(spark, texts.items()), MinHash(words), tiling
    )
    assert collect_components(result_df) == reference_near_duplicates(texts, words)


@pytest.mark.parametrize("crowd_rows", [4, TilingConfig().crowd_rows])
def test_full_search_matches_reference_without_centre_comparisons(
    spark, monkeypatch, crowd_rows
):
    original_fn = near_dedup._requests_to_centres
    monkeypatch.setattr(
        near_dedup, "_requests_to_centres", lambda *args: original_fn(*args).limit(0)
    )
    texts = make_borderline_texts()
    tiling = TilingConfig(block_rows=16, chunk_bytes=6000, crowd_rows=crowd_rows)
    result_df = find_near_duplicates(
        create_documents_df(spark, texts.items()), MinHash(2), tiling
    )
    assert collect_components(result_df) == reference_near_duplicates(texts, 2)


def test_large_pool_pruning_drops_only_texts_with_low_cross_group_overlap(spark):
    passage = "a b c d e f g h"
    groups_and_suffixes = [
        (0, ""),
        (1, "i j i"),
        (2, "k l m"),
        (3, "n o p"),
        (3, "n o p q"),
        (5, "r s t"),
        (6, "t s r"),
    ]
    texts = [
        (node, f"{passage} {suffix}")
        for node, (_, suffix) in enumerate(groups_and_suffixes)
    ]
    texts_df = table(
        spark,
        "node bigint, text string, n_shingles bigint",
        [(*t, len(set(t[1].split()))) for t in texts],
    )
    large_pool = [
        ("crowded", False, node, group)
        for node, (group, _) in enumerate(groups_and_suffixes)
    ]
    pools_df = table(
        spark,
        "pool string, in_core boolean, node bigint, group bigint",
        [*large_pool, ("small", False, 2, 2)],
    )
    pruned_df = near_dedup._prune_large_pools(
        pools_df, texts_df, MinHash(shingle_words=1), crowd_rows=3
    ).select("pool", "node")
    assert sorted(pruned_df.collect()) == [
        ("crowded", 0),
        ("crowded", 1),
        ("crowded", 5),
        ("crowded", 6),
        ("small", 2),
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("common, own", [(0, 50), (50, 25), (80, 10), (8, 1)])
def test_minhash_estimates_and_band_collision_rates_match_theory(bits, common, own):
    minhash = MinHash(shingle_words=1, bits=bits)
    similarity = common / (common + 2 * own)
    n_pairs = 400

    def build_sketches(side: str) -> pa.StructArray:
        words = [*range(common), *(f"{side}{n}" for n in range(own))]
        return minhash.sketch(
            pa.array(
                [
                    " ".join(f"{pair}-{word}" for word in words)
                    for pair in range(n_pairs)
                ]
            )
        )

    left = build_sketches("left")
    right = build_sketches("right")
    signatures = [minhash.unpack(side.field("signature")) for side in (left, right)]
    assert signatures[0][0].nbytes == 32 * bits
    assert minhash.estimate(*signatures).mean() == pytest.approx(similarity, abs=0.01)
    shared_bands = np.equal(
        *(side.field("buckets").flatten().to_numpy() for side in (left, right))
    )
    assert shared_bands.mean() == pytest.approx(
        similarity**minhash.band_rows, abs=0.015
    )
    assert similarity < 0.8 or minhash.may_be_similar(*signatures).all()


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = prose(3, 200_000)
    rows = [
        (None, prose(1)),
        (4, prose(1)),
        (4, prose(1)),
        (9, prose(1) + " more"),
        (None, prose(2)),
    ]
    rows += [
        (10, None),
        (11, None),
        (12, ""),
        (20, long_text),
        (21, long_text + " more"),
    ]
    extra_columns = {name: F.lit("mine") for name in ("digest", "copy", "row", "kept")}
    actual = (
        drop_near_duplicates(
            create_documents_df(spark, rows).withColumns(extra_columns)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert actual == [(*rows[i], *["mine"] * 4) for i in (4, 1, 5, 6, 7, 8)]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: " "}])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert collect_components(
        find_near_duplicates(create_documents_df(spark, texts.items()))
    ) == reference_near_duplicates(texts, 5)
