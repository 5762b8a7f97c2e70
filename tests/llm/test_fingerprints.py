"""Test that Merkle trees match a reference implementation and that tree diffs locate edits."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    prose,
    sha256,
    table,
)
from wipeledger.llm.fingerprints import (
    compare_versions,
    build_merkle_tree,
    split_paragraphs,
)

VERSIONS_SCHEMA = "old string, new string"


def reference_merkle_root(text: str | None) -> str:
    def hash_node(level: str, *content: str) -> str:
        return sha256(" ".join([level, *content]))

    sections = [[]]
    for paragraph in re.findall(r"[^\n]+\s*|\s+", text or "", re.ASCII):
        sentences = re.findall(r"[^.!?]+[.!?]*\s*|[.!?]+\s*", paragraph, re.ASCII)
        assert "".join(sentences) == paragraph
        sections[-1].append(
            hash_node(
                "paragraph",
                *(hash_node("sentence", sentence) for sentence in sentences),
            )
        )
        if paragraph.count("\n") > 1 or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node(
        "root", *(hash_node("section", *section) for section in sections if section)
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb\n",
        "a\n\nb",
        "b\na",
        "a. b",
        "a.b",
        "\n".join(map(prose, range(60))),
    ]
    rows = (
        create_documents_df(spark, enumerate(texts))
        .select("text", build_merkle_tree("text")["hash"], split_paragraphs("text"))
        .collect()
    )
    assert [(root, "".join(paragraphs)) for _, root, paragraphs in rows] == [
        (reference_merkle_root(row[0]), row[0] or "") for row in rows
    ]
    assert len({root for _, root, _ in rows}) == len({text or "" for text in texts})


@pytest.mark.parametrize("count", [80, 30_000])
def test_diff_locates_changed_inserted_and_deleted_paragraphs(spark, count):
    old = [f"{prose(n, 4)} Number {n}.\n" for n in range(count)]
    new = [*old[:10], "Changed.\n", *old[11:40], "Inserted.\n", *old[40:70], *old[71:]]
    row = compare_versions(
        table(spark, VERSIONS_SCHEMA, [("".join(old), "".join(new))]), "old", "new"
    ).first()
    assert (row.is_equal, row.removed_paragraphs, row.added_paragraphs) == (
        False,
        [10, 70],
        [10, 40],
    )
    assert 0.9 < row.likeness < 1


def test_diff_handles_equal_empty_unrelated_moved_and_repeated_paragraphs(spark):
    pairs = [
        ("a\nb", "a\nb"),
        (None, ""),
        ("a", "b"),
        (None, "a\nb"),
        ("a\nb\n", "b\na\n"),
        ("a\n", "a\na\n"),
    ]
    versions_df = table(spark, VERSIONS_SCHEMA, pairs).withColumns(
        {"likeness": F.lit("old"), "_fields": F.lit("mine")}
    )
    rows = compare_versions(versions_df, "old", "new").collect()
    assert [
        (row.is_equal, row.removed_paragraphs, row.added_paragraphs) for row in rows
    ] == [
        (True, [], []),
        (True, [], []),
        (False, [0], [0]),
        (False, [], [0, 1]),
        (False, [], []),
        (False, [], [1]),
    ]
    assert [row.likeness for row in rows[:4]] == [1, 1, 0, 0]
    assert all(0 < row.likeness < 1 and row["_fields"] == "mine" for row in rows[4:])


def test_diff_avoids_python_udfs_and_shuffles_and_handles_empty_input(
    spark, corpus_dir
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_physical_plan(compare_versions(docs, "text", "lang")),
    )
    assert (
        compare_versions(table(spark, VERSIONS_SCHEMA, []), "old", "new").collect()
        == []
    )
