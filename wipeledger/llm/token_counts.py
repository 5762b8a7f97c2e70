"""Count tokens per field or section so that the counts add up to the model's actual input.

Encoding sections separately would introduce spurious tokens at every boundary. Instead, each document is encoded
once, each token is mapped to its character span, and the spans are interval-joined to the sections. Both sides of
the join are in the same row, so tokens are never shuffled.
"""

import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.llm.batches import (
    TaskLocal,
    make_batch_udf,
    byte_to_char_indices,
    lengths_to_offsets,
    indices_within_segments,
    to_list_array,
)
from wipeledger.llm.columns import whole_text, expand_struct
from wipeledger.llm.piece_encoder import PieceEncoder
from wipeledger.llm.piece_model import PieceModel
from wipeledger.llm.tokenization import surface_bytes

# Each rule scores a token's candidate sections from the start and end of their overlap; the lowest score wins.
ALLOCATION_RULES = {
    "most": lambda starts, ends: starts - ends,
    "first": lambda starts, ends: starts,
    "last": lambda starts, ends: -ends,
}

_SECTION_FIELDS = "name: string, start: bigint, end: bigint"
_SECTIONS_ARROW_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_COUNTS_SCHEMA = (
    "struct<n_tokens: bigint, n_unassigned: bigint, "
    f"sections: array<struct<{_SECTION_FIELDS}, n_tokens: bigint, n_crossing: bigint>>>"
)
_LEAD_END_PATTERN = re.compile(r"[.!?]\s+|\n\s*")
_PARAGRAPH_END_PATTERN = re.compile(r"\n\s*")

Splitter = Callable[[str], list[tuple[str, int, int]]]
Spans = tuple[np.ndarray, np.ndarray]


def count_tokens(
    docs: DataFrame,
    sections: Column | Splitter,
    model: PieceModel,
    rule: str = "most",
    text: str = "text",
) -> DataFrame:
    """Add `n_tokens`, `n_unassigned` and a `sections` array with per-section `n_tokens` and `n_crossing`.

    `sections` is a column, or a function of the text, that lists (name, start, end) in any order. Offsets are in code
    points and the end is exclusive. A token contained in a section counts towards it. A token that crosses a boundary
    is assigned to exactly one overlapping section according to `rule`: the one with `most` of its characters (ties go
    to the earlier), the `first` or the `last`. `n_crossing` counts the tokens assigned that way, and tokens that
    overlap no section are unassigned, so counts for non-overlapping sections add up to the document total.
    BOS and EOS tokens are not counted.

    Null text is treated as empty and has no tokens, and a null array has no sections. Sections that are empty,
    reversed, out of range or missing a bound get no tokens. All rows are preserved, and existing columns with the
    output names are overwritten.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(
            f"The rule must be one of {', '.join(ALLOCATION_RULES)}, not {rule!r}"
        )
    encoder = TaskLocal(lambda: PieceEncoder(model))
    byte_lengths = np.array([len(surface) for surface in surface_bytes(model)])

    def count_batch(texts: pa.Array, section_lists: pa.Array) -> pa.Array:
        normalised = encoder.value.normalise(texts)
        ids, token_offsets = encoder.value.encode(normalised)
        text_lengths = pc.utf8_length(texts).to_numpy()
        text_ends = np.cumsum(
            text_lengths + (text_lengths > 0) * model.adds_leading_space
        )
        text_starts = text_ends - text_lengths
        token_spans = _token_spans(
            b"".join(normalised),
            byte_lengths[ids],
            np.repeat(text_starts, np.diff(token_offsets)),
        )

        sections_per_text = section_lists.value_lengths().fill_null(0).to_numpy()
        names, starts, ends = section_lists.flatten().flatten()
        base_offsets = np.repeat(text_starts, sections_per_text)
        max_offsets = np.repeat(text_lengths, sections_per_text)
        bounds = pc.coalesce(starts, pa.array(max_offsets)), ends.fill_null(0)
        section_spans = tuple(
            base_offsets + np.clip(bound.to_numpy(), 0, max_offsets) for bound in bounds
        )

        token_idx, section_idx, is_crossing = _allocate_tokens_to_sections(
            token_spans, section_spans, rule
        )
        section_fields = {"name": names, "start": starts, "end": ends}
        section_fields["n_tokens"] = np.bincount(section_idx, minlength=len(names))
        section_fields["n_crossing"] = np.bincount(
            section_idx[is_crossing], minlength=len(names)
        )
        unassigned_counts = np.diff(
            lengths_to_offsets(np.bincount(token_idx, minlength=len(ids)) == 0)[
                token_offsets
            ]
        )
        section_counts = to_list_array(
            pa.StructArray.from_arrays(section_fields.values(), list(section_fields)),
            lengths_to_offsets(sections_per_text),
        )
        totals = {
            "n_tokens": np.diff(token_offsets),
            "n_unassigned": unassigned_counts,
            "sections": section_counts,
        }
        return pa.StructArray.from_arrays(totals.values(), list(totals))

    def split_and_count(texts: pa.Array) -> pa.Array:
        return count_batch(
            texts, pa.array(map(sections, texts.to_pylist()), _SECTIONS_ARROW_TYPE)
        )

    if not isinstance(sections, Column):
        return expand_struct(
            docs, make_batch_udf(split_and_count, _COUNTS_SCHEMA)(whole_text(text))
        )
    typed_sections = sections.cast(f"array<struct<{_SECTION_FIELDS}>>")
    return expand_struct(
        docs,
        make_batch_udf(count_batch, _COUNTS_SCHEMA)(whole_text(text), typed_sections),
    )


def join_fields(docs: DataFrame, *fields: str, separator: str = "\n") -> DataFrame:
    """Concatenate `fields` with `separator` into `text` and store their spans in `sections`. Nulls count as empty."""
    sections, start = [], F.lit(0)
    for field in fields:
        end = start + F.length(whole_text(field))
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return docs.withColumns(
        {
            "text": F.concat_ws(separator, *map(whole_text, fields)),
            "sections": F.array(*sections),
        }
    )


def lead_and_paragraphs(text: str) -> list[tuple[str, int, int]]:
    """Split the full text into a `lead` (first sentence) and `paragraph` spans, each including trailing whitespace."""
    lead_end = match.end() if (match := _LEAD_END_PATTERN.search(text)) else len(text)
    ends = sorted(
        {
            lead_end,
            len(text),
            *(match.end() for match in _PARAGRAPH_END_PATTERN.finditer(text, lead_end)),
        }
    )
    return [
        ("lead", 0, lead_end),
        *(("paragraph", start, end) for start, end in pairwise(ends)),
    ]


def _token_spans(
    data: bytes, byte_lengths: np.ndarray, text_starts: np.ndarray
) -> Spans:
    """Return each token's character span. The leading space added by the model maps to the text's first character."""
    char_indices = byte_to_char_indices(data)
    byte_offsets = lengths_to_offsets(byte_lengths)
    first_chars = char_indices[byte_offsets[:-1]]
    last_chars = char_indices[byte_offsets[1:] - 1]
    return np.maximum(first_chars, text_starts), np.maximum(last_chars, text_starts) + 1


def _allocate_tokens_to_sections(
    token_spans: Spans, section_spans: Spans, rule: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Interval-join sorted tokens to sections; return token indices, section indices and boundary-crossing flags."""
    (token_starts, token_ends), (section_starts, section_ends) = (
        token_spans,
        section_spans,
    )
    first_tokens = np.searchsorted(token_ends, section_starts, "right")
    overlap_counts = np.where(
        section_starts < section_ends,
        np.searchsorted(token_starts, section_ends) - first_tokens,
        0,
    )
    section_idx = np.repeat(np.arange(len(section_starts)), overlap_counts)
    token_idx = first_tokens[section_idx] + indices_within_segments(overlap_counts)
    is_crossing = (token_starts[token_idx] < section_starts[section_idx]) | (
        token_ends[token_idx] > section_ends[section_idx]
    )

    candidates = np.flatnonzero(is_crossing)
    overlap_starts = np.maximum(
        token_starts[token_idx[candidates]], section_starts[section_idx[candidates]]
    )
    overlap_ends = np.minimum(
        token_ends[token_idx[candidates]], section_ends[section_idx[candidates]]
    )
    ranked = candidates[
        np.lexsort(
            (
                overlap_starts,
                ALLOCATION_RULES[rule](overlap_starts, overlap_ends),
                token_idx[candidates],
            )
        )
    ]
    is_assigned = ~is_crossing
    is_assigned[ranked[np.diff(token_idx[ranked], prepend=-1) > 0]] = True
    return token_idx[is_assigned], section_idx[is_assigned], is_crossing[is_assigned]
