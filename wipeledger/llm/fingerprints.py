"""Merkle tree fingerprints of documents: equal roots mean identical texts, and differing subtrees locate edits.

The root hashes its sections, each section its paragraphs, and each paragraph its sentences. Sections end at blank
lines and at content-defined boundaries about every eight paragraphs, so a text without blank lines is still split,
and an insertion changes only the section that contains it. Everything is computed per row with built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.functions.arrays import group_by_key, let
from wipeledger.llm.columns import whole_text, expand_struct

# Both patterns split text without dropping any characters.
_PARAGRAPH_PATTERN = r"[^\n]+\s*|\s+"
_SENTENCE_PATTERN = r"[^.!?]+[.!?]*\s*|[.!?]+\s*"
_SECTION_BOUNDARY_THRESHOLD = "2"


def split_paragraphs(text: str) -> Column:
    """Split a text column into paragraphs, each consisting of one line and its trailing whitespace."""
    return F.regexp_extract_all(whole_text(text), F.lit(_PARAGRAPH_PATTERN), 0)


def build_merkle_tree(text: str) -> Column:
    """Build the Merkle tree of column `text` as (hash, sections[hash, paragraphs[hash, number, sentences[]]]).

    Hashes are hex-encoded SHA-256, and paragraphs are numbered from 0. Null or empty text gives a root with no sections.
    """
    sections = let(
        F.transform(split_paragraphs(text), _build_paragraph_node), _build_section_nodes
    )
    return let(
        sections,
        lambda section_nodes: F.struct(
            _node_hash("root", section_nodes["hash"]), section_nodes.alias("sections")
        ),
    )


def likeness(tree: Column, other: Column) -> Column:
    """Return the Dice similarity of two trees' distinct node hashes, from 0 to 1. Only identical texts score 1."""

    def dice(nodes: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(nodes[0], nodes[1]))
            / (F.size(nodes[0]) + F.size(nodes[1]))
        )

    return F.when(tree["hash"] == other["hash"], 1.0).otherwise(
        let(F.array(_distinct_node_hashes(tree), _distinct_node_hashes(other)), dice)
    )


def find_changed_paragraphs(tree: Column, baseline: Column) -> Column:
    """Return the indices of paragraphs added or modified in `tree`. Swap the arguments to find removed ones.

    Only sections that differ are compared. Paragraphs that have only moved do not count as changes.
    """

    def get_candidates(left: Column, right: Column) -> Column:
        return F.flatten(
            _find_unmatched_nodes(left["sections"], right["sections"])["paragraphs"]
        )

    return F.sort_array(
        _find_unmatched_nodes(
            get_candidates(tree, baseline), get_candidates(baseline, tree)
        )["number"]
    )


def compare_versions(docs: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Compare two text columns and add `is_equal`, `likeness`, `removed_paragraphs` and `added_paragraphs`.

    Null texts are treated as empty. All rows are preserved; existing columns with the output names are overwritten.
    """

    def compare_trees(trees: Column) -> Column:
        old, new = trees[0], trees[1]
        return F.struct(
            (old["hash"] == new["hash"]).alias("is_equal"),
            likeness(old, new).alias("likeness"),
            find_changed_paragraphs(old, new).alias("removed_paragraphs"),
            find_changed_paragraphs(new, old).alias("added_paragraphs"),
        )

    return expand_struct(
        docs,
        let(
            F.array(build_merkle_tree(old_col), build_merkle_tree(new_col)),
            compare_trees,
        ),
    )


def _node_hash(level: str, content: Column) -> Column:
    """Hash `content` with its level as a domain separator, so that text cannot collide with a list of hashes."""
    return F.sha2(F.concat_ws(" ", F.lit(level), content), 256).alias("hash")


def _build_paragraph_node(text: Column, number: Column) -> Column:
    def build_node(sentence_hashes: Column) -> Column:
        before_blank_line = F.substring_index(text, "\n", 2) != text
        fields = (
            number.alias("number"),
            sentence_hashes.alias("sentences"),
            before_blank_line.alias("before_blank_line"),
        )
        return F.struct(_node_hash("paragraph", sentence_hashes), *fields)

    sentences = F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0)
    return let(
        F.transform(sentences, lambda sentence: _node_hash("sentence", sentence)),
        build_node,
    )


def _build_section_nodes(nodes: Column) -> Column:
    def is_section_end(node: Column) -> Column:
        return (
            node["before_blank_line"]
            | (node["hash"] < _SECTION_BOUNDARY_THRESHOLD)
            | (node["number"] == F.size(nodes) - 1)
        )

    def build_section(end: Column, prev_end: Column) -> Column:
        paragraphs = F.slice(nodes, prev_end + 2, end - prev_end)
        return F.struct(
            _node_hash("section", paragraphs["hash"]), paragraphs.alias("paragraphs")
        )

    def split_sections(ends: Column) -> Column:
        return F.transform(
            ends,
            lambda end, i: build_section(
                end, F.coalesce(F.get(ends, i - 1), F.lit(-1))
            ),
        )

    return let(F.filter(nodes, is_section_end)["number"], split_sections)


def _distinct_node_hashes(tree: Column) -> Column:
    paragraphs = F.flatten(tree["sections"]["paragraphs"])
    level_hashes = (
        F.array(tree["hash"]),
        tree["sections"]["hash"],
        paragraphs["hash"],
        F.flatten(paragraphs["sentences"]),
    )
    return F.array_distinct(F.concat(*level_hashes))


def _find_unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the multiset difference by hash: each of `other_nodes` removes the first remaining match in `nodes`."""

    def tag_side(side: Column, is_own: bool) -> Column:
        return F.transform(
            side,
            lambda node: F.struct(node.alias("node"), F.lit(is_own).alias("is_own")),
        )

    def get_unmatched(group: Column) -> Column:
        own_nodes = F.filter(group, lambda item: item["is_own"])["node"]
        return F.slice(own_nodes, F.size(group) - F.size(own_nodes) + 1, F.size(group))

    by_hash = group_by_key(
        F.concat(tag_side(nodes, True), tag_side(other_nodes, False)),
        lambda item: item["node"]["hash"],
    )
    return F.flatten(F.transform(F.map_values(by_hash), get_unmatched))
