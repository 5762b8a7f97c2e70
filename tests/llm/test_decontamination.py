"""Test automaton-based contamination detection against a brute-force n-gram lookup."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_contamination,
    reference_ngrams,
    reference_words,
    get_physical_plan,
    prose,
    sha256,
    table,
)
from wipeledger.llm.decontamination import drop_contaminated, find_contamination
from wipeledger.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    "window, bytes_per_scan", [(4, 2**20), (5, 2**20), (10, 2**20), (5, 400)]
)
def test_finds_overlapping_matches_and_their_spans(spark, window, bytes_per_scan):
    rng = random.Random(window)

    def make_random_text(word_count: int) -> str:
        sampled_words = rng.choices(["a", "A", "ab", "É", "é🙂"], k=word_count)
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", " - "]) for word in sampled_words
        )

    items = [(item_id, make_random_text(rng.randint(3, 14))) for item_id in range(25)]
    items += [
        items[0],
        (0, make_random_text(12)),
        (None, make_random_text(6)),
        (90, None),
        (91, ""),
        (92, "?!"),
        (93, "byte"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            make_random_text(5) + (text or "") + make_random_text(30)
            for _, text in items
        ),
    ]
    rows = [*enumerate(texts), (None, texts[20]), (20, texts[20])]
    options = {"window_words": window, "bytes_per_scan": bytes_per_scan}
    actual = find_contamination(
        create_documents_df(spark, rows),
        table(spark, BENCHMARK_SCHEMA, items),
        **options,
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        n_words, hits, item_ids = reference_contamination(
            row.text, reference_ngrams(items, window)
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hits),
            sorted(item_ids),
        )
        words = reference_words(row.text)
        assert [span.start for span in row.spans] == [
            words[i].start() for i in sorted(hits) if i - 1 not in hits
        ]
        assert [span.end for span in row.spans] == [
            words[i].end() for i in sorted(hits) if i + 1 not in hits
        ]


def test_matches_benchmark_columns_separately_and_ignores_nine_word_overlap(spark):
    question, answer = prose(1, 20), prose(2, 12)
    benchmark_df = table(
        spark,
        "item_id string, question string, answer string",
        [("q-1", question, answer)],
    )
    cross_column_text = " ".join(question.split()[-9:] + answer.split()[:9])
    texts = [f"{prose(3, 200_000)} {question.upper()}", answer, cross_column_text]
    result_df = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        benchmark_df,
        ["question", "answer"],
    )
    assert result_df.orderBy("doc_id").select("n_hit", "item_ids").collect() == [
        (20, ["q-1"]),
        (12, ["q-1"]),
        (0, []),
    ]


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    rows = [(1, f"So: {prose(1, 12)}"), (2, prose(2)), (3, None)]
    docs = table(spark, "doc_id bigint, text string", rows).withColumns(
        {"n_hit": F.lit(7), "row": F.lit("mine")}
    )
    clean_df = drop_contaminated(
        docs, table(spark, BENCHMARK_SCHEMA, [(1, prose(1, 12))])
    )
    assert clean_df.collect() == [(*row, 7, "mine") for row in rows[1:]]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, "some text")]),
            table(spark, BENCHMARK_SCHEMA, []),
        ).count()
        == 1
    )
    assert (
        find_contamination(
            create_documents_df(spark, []),
            table(spark, BENCHMARK_SCHEMA, [(1, "some text")]),
        ).collect()
        == []
    )
