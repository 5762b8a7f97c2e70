"""Test per-section token counts against a token-by-token reference implementation."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose, table
from wipeledger.llm.queries import section_token_counts
from wipeledger.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    join_fields,
    lead_and_paragraphs,
)

SECTIONED_TEXT_SCHEMA = (
    "text string, parts array<struct<name: string, start: int, end: int>>"
)


def reference_token_counts(
    tokenizer, text: str, sections: list[tuple], rule: str
) -> tuple[int, list[int], list[int]]:
    byte_to_char = [
        0,
        *(
            i
            for i, character in enumerate(text.replace("▁", " "))
            for _ in character.encode()
        ),
    ]
    n_unassigned = 0
    token_counts = [0] * len(sections)
    crossing_counts = [0] * len(sections)
    offset = 0
    for token in tokenizer.encode(text):
        n_bytes = (
            1
            if tokenizer.is_byte(token)
            else len(tokenizer.id_to_piece(token).replace("▁", " ").encode())
        )
        char_positions, offset = (
            set(byte_to_char[offset : offset + n_bytes]),
            offset + n_bytes,
        )
        overlaps = {
            i: char_positions & set(range(start, end))
            for i, (_, start, end) in enumerate(sections)
        }
        candidates = sorted(
            (i for i in overlaps if overlaps[i]), key=lambda i: min(overlaps[i])
        )
        if not candidates:
            n_unassigned += 1
            continue
        section_index = {
            "first": candidates[0],
            "last": candidates[-1],
            "most": max(candidates, key=lambda i: len(overlaps[i])),
        }[rule]
        token_counts[section_index] += 1
        crossing_counts[section_index] += overlaps[section_index] != char_positions
    return n_unassigned, token_counts, crossing_counts


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_token_allocation_matches_reference_for_random_sections_with_gaps(
    spark, model, library, rule
):
    rng, rows = random.Random(3), []
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        *(f"International {prose(seed, 8)} understanding" for seed in range(60)),
    ]:
        boundaries = sorted(rng.choices(range(len(text) + 1), k=12))
        rows.append(
            (
                text,
                rng.sample(
                    [("part", start, end) for start, end in pairwise(boundaries)], 9
                ),
            )
        )
    for row in count_tokens(
        table(spark, SECTIONED_TEXT_SCHEMA, rows), F.col("parts"), model, rule
    ).collect():
        counts = [
            [section[name] for section in row.sections]
            for name in ("n_tokens", "n_crossing")
        ]
        assert (row.n_unassigned, *counts) == reference_token_counts(
            library, row.text, row.parts, rule
        )
        assert (
            row.n_tokens
            == row.n_unassigned + sum(counts[0])
            == len(library.encode(row.text))
        )


def test_field_counts_sum_to_total_unlike_separate_encoding(spark, model, library):
    fields_df = table(
        spark,
        "title string, note string, body string",
        [("inter", None, "national news")],
    )
    joined_df = join_fields(fields_df, "title", "note", "body", separator="")
    row = count_tokens(joined_df, F.col("sections"), model).first()
    assert [(section.name, section.n_tokens) for section in row.sections] == [
        ("title", 0),
        ("note", 0),
        ("body", 2),
    ]
    assert (
        row.n_tokens
        == 2
        < len(library.encode("inter") + library.encode("national news"))
    )


def test_invalid_sections_get_zero_tokens_and_existing_output_columns_are_overwritten(
    spark, model
):
    invalid_sections = [
        ("reversed", 5, 1),
        ("outside", 50, 60),
        ("open", 0, None),
        ("open", None, 4),
        None,
    ]
    rows = [
        ("one two", [*invalid_sections, ("wide", -5, 99)]),
        ("one two", None),
        (None, [("all", 0, 5)]),
        ("", []),
    ]
    docs = table(spark, SECTIONED_TEXT_SCHEMA, rows).withColumns(
        {"n_tokens": F.lit("old"), "_fields": F.lit("mine")}
    )
    result_df = count_tokens(docs, F.col("parts"), model).select(
        "n_tokens", "n_unassigned", "sections.n_tokens", "_fields"
    )
    expected = [(2, 0, [0, 0, 0, 0, 0, 2]), (2, 2, []), (0, 0, [0]), (0, 0, [])]
    assert result_df.collect() == [(*counts, "mine") for counts in expected]


def test_lead_and_paragraphs_leave_no_tokens_unassigned(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "One. Two.\n\n  Three\n",
        "\n".join(prose(seed, 5) for seed in range(40_000)),
    ]
    rows = (
        count_tokens(
            create_documents_df(spark, enumerate(texts)), lead_and_paragraphs, model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert {row.n_unassigned for row in rows} == {0}
    bounds = [section[:3] for section in rows[-2].sections]
    assert bounds == [("lead", 0, 5), ("paragraph", 5, 13), ("paragraph", 13, 19)]
    assert len(rows[-1].sections) == 40_000


def test_handles_empty_input_and_rejects_unknown_rule(spark, model):
    assert (
        count_tokens(
            create_documents_df(spark, []), lead_and_paragraphs, model
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="must be one of"):
        count_tokens(create_documents_df(spark, []), lead_and_paragraphs, model, "half")
