"""Small test corpora and pure-Python reference implementations of the operators. All text is synthetic."""

import hashlib
import random
import re
import string
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "  two  spaces  ",
    "tab\tand\r\nbreaks\r",
    "▁mark ▁ inside▁",
    "<s> </s> <unk> <0x41>",
    "nul\0byte \0",
    "Größe ÉCOLE ñandú İ",
    "𝔘nicode 🙂🙂 漢字かな �",
    "no break space",
    "." * 70,
    " " * 70 + "x",
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        )
    )


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows spread across multiple partitions."""
    return table(spark, "doc_id bigint, text string", list(rows)).repartition(3)


def prose(seed: int, words: int = 60) -> str:
    """Generate a deterministic synthetic sentence. Different seeds produce almost no overlap."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ko",
        "ti",
        "mu",
        "ren",
        "sol",
        "da",
        "fi",
        "gu",
        "lan",
        "pe",
        "zo",
    ]
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
        ).capitalize()
        + "."
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def reference_words(text: str | None) -> list[re.Match]:
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
        )
    )


def reference_ngrams(items: list[tuple], ngram_size: int) -> dict[tuple, set]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tuple(match[0] for match in reference_words(text))
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    return dict(ngram_index)


def reference_contamination(
    text: str | None, ngram_index: dict[tuple, set]
) -> tuple[int, set[int], set]:
    """Return the word count, the positions of contaminated words and the matching benchmark item IDs."""
    words = tuple(match[0] for match in reference_words(text))
    hit_positions = set()
    item_ids = set()
    for ngram_size in set(map(len, ngram_index)):
        for start in range(len(words) - ngram_size + 1):
            if matched_ids := ngram_index.get(words[start : start + ngram_size]):
                hit_positions.update(range(start, start + ngram_size))
                item_ids |= matched_ids
    return len(words), hit_positions, item_ids - {None}


def reference_line_dedup(texts: list[str | None], min_chars: int) -> list[str | None]:
    """Deduplicate lines by brute force, checking each run of lines against all runs that start earlier in the corpus."""
    trie, results = {}, []
    for text in texts:
        lines = (text or "").split("\n")
        non_blank = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        is_duplicate = [False] * (len(non_blank) + 1)
        for start in range(len(non_blank)):
            node, n_chars = trie, 0
            for stop, (_, line) in enumerate(non_blank[start:], start + 1):
                n_chars += len(line)
                if line in node and n_chars >= min_chars:
                    is_duplicate[start:stop] = [True] * (stop - start)
                node = node.setdefault(line, {})
        removed_lines = set()
        for i, (line_no, _) in enumerate(non_blank):
            if is_duplicate[i]:
                removed_lines.update(
                    range(
                        line_no,
                        non_blank[i + 1][0] if is_duplicate[i + 1] else line_no + 1,
                    )
                )
        results.append(
            text
            and "\n".join(
                line
                for line_no, line in enumerate(lines)
                if line_no not in removed_lines
            )
        )
    return results


def reference_near_duplicates(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int = 80
) -> dict[int, tuple]:
    """Map each document ID to (shingle count, component ID, kept flag) using all-pairs Jaccard similarity."""
    shingle_sets = {}
    for doc_id, text in sorted(texts.items()):
        words = tuple(
            re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
        )
        shingle_sets[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components = {}
    for doc_id, shingles in shingle_sets.items():
        overlaps = (
            (other, len(shingles & shingle_sets[other])) for other in components
        )
        linked = {
            components[o]
            for o, n in overlaps
            if n
            and 100 * n >= threshold_pct * (len(shingles) + len(shingle_sets[o]) - n)
        }
        min_id = min(linked, default=doc_id)
        components = {
            other: min_id if root in linked else root
            for other, root in components.items()
        } | {doc_id: min_id}
    return {
        doc_id: (len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    }
