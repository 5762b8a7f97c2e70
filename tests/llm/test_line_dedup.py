"""Test suffix-array line deduplication against a brute-force comparison of all runs of lines."""

import random
from os.path import commonprefix

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_line_dedup,
    prose,
    table,
)
from wipeledger.llm.line_dedup import remove_repeated_lines
from wipeledger.llm.queries import documents_without_repeated_lines
from wipeledger.llm.suffix_array import find_longest_previous_factors


def test_longest_previous_factors_match_brute_force_across_blocks(spark):
    rng = random.Random(5)
    base = rng.choices(range(2), k=70)
    sequences = [
        base,
        [1] * 40,
        base[9:60] + [2],
        [0, 1] * 16,
        base[:8],
        base[:16],
        base[:33] + [2] + base[34:],
        base,
    ]
    sequences += [rng.choices(range(3), k=rng.randint(1, 20)) for _ in range(20)]
    rows = [
        (doc, 0, pos, symbol)
        for doc, symbols in enumerate(sequences)
        for pos, symbol in enumerate(symbols)
    ]
    suffixes = [sequences[doc][pos:] for doc, _, pos, _ in rows]
    expected = [
        (*row[:3], length)
        for i, row in enumerate(rows[1:], 1)
        if (
            length := max(
                len(commonprefix([suffixes[i], earlier])) for earlier in suffixes[:i]
            )
        )
    ]
    symbols_df = table(spark, "doc bigint, variant bigint, at int, symbol bigint", rows)
    assert (
        sorted(
            find_longest_previous_factors(symbols_df, suffixes_per_block=3).collect()
        )
        == expected
    )


def test_removes_short_lines_only_when_run_reaches_min_chars(spark):
    rng = random.Random(6)
    lines = ["}", " }\r", "", "  ", "end", "größer🙂", "a line of 23 characters"]
    random_texts = [
        "\n".join(rng.choices([*lines, prose(n, 2)], k=rng.randint(1, 14)))
        for n in range(150)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *random_texts[6:10]]
    deduped_df = remove_repeated_lines(
        create_documents_df(spark, enumerate(texts)),
        min_chars=25,
        suffixes_per_block=50,
    )
    rows = deduped_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == reference_line_dedup(texts, 25)
    for row, text in zip(rows, texts):
        removed_lines = {
            line_no
            for first, last in row.removed_runs
            for line_no in range(first, last + 1)
        }
        assert row.n_removed_lines == len(removed_lines)
        assert row.text == (
            text
            and "\n".join(
                line
                for i, line in enumerate(text.split("\n"))
                if i not in removed_lines
            )
        )


def test_keeps_first_occurrence_of_lines_repeated_across_or_within_documents(spark):
    banner = prose(0, 12)
    rows = [
        (0, "\n".join([prose(-1000, 12)] * 500)),
        *((n, f"{banner}\n{prose(n, 3)}") for n in range(1, 300)),
    ]
    texts = [
        row.text
        for row in remove_repeated_lines(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    ]
    assert texts == [
        prose(-1000, 12),
        rows[1][1],
        *(prose(n, 3) for n in range(2, 300)),
    ]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    first = prose(1)
    second = prose(2)
    long_line = prose(3, 200_000)
    rows = [
        (None, first),
        (5, first),
        (5, first),
        (7, f"{second}\nx"),
        (7, f"{second}\ny"),
    ]
    rows.append((8, f"{long_line}\n{first}"))
    extra_columns = {
        name: F.lit("mine")
        for name in ("doc", "row", "repeats", "_cut", "n_removed_lines")
    }
    docs = create_documents_df(spark, rows).withColumns(extra_columns)
    actual = remove_repeated_lines(docs).orderBy("doc_id", "n_removed_lines").collect()
    assert [(row.doc_id, row.n_removed_lines) for row in actual] == [
        (None, 1),
        (5, 0),
        (5, 0),
        (7, 0),
        (7, 1),
        (8, 1),
    ]
    assert {(row.doc, row.row, row.repeats, row["_cut"]) for row in actual} == {
        ("mine",) * 4
    }
    assert actual[-1].text == long_line


def test_handles_empty_input(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
