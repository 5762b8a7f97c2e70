"""SentencePiece encoding and decoding as column functions. Neither shuffles; only the vocabulary is sent to tasks."""

import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from wipeledger.llm.batches import (
    TaskLocal,
    make_batch_udf,
    from_lists,
    to_list_array,
    to_utf8_bytes,
)
from wipeledger.llm.columns import whole_text
from wipeledger.llm.piece_encoder import PieceEncoder
from wipeledger.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(text_col: str, model: PieceModel) -> Column:
    """Encode the full text in `text_col` as token ids wrapped in BOS and EOS, matching the sentencepiece library.

    Null or empty text yields only BOS and EOS. Out-of-vocabulary characters fall back to byte tokens.
    """
    encoder = TaskLocal(lambda: PieceEncoder(model))

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.value.encode(encoder.value.normalise(texts))
        ids_with_bos_eos = np.insert(
            ids,
            np.repeat(offsets, 2)[1:-1],
            np.tile([model.begin_id, model.end_id], len(texts)),
        )
        return to_list_array(ids_with_bos_eos, offsets + 2 * np.arange(len(offsets)))

    return make_batch_udf(encode_batch, "array<int>")(whole_text(text_col))


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode in-vocabulary token ids to text, matching the sentencepiece library. Null decodes to an empty string.

    Control tokens produce no output, and each invalid UTF-8 byte is replaced with U+FFFD.
    This is the inverse of `encode`, except that the whitespace marker (U+2581) decodes to a space.
    """
    return make_batch_udf(make_batch_decoder(model), "string")(token_ids)


def round_trip(text_col: str, model: PieceModel) -> Column:
    """Return a text column's token `ids` and their `decoded` text, using one Python worker instead of two."""
    decode_batch = make_batch_decoder(model)

    def with_decoded_text(id_lists: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [id_lists, pa.array(decode_batch(id_lists), pa.string())],
            ["ids", "decoded"],
        )

    return make_batch_udf(
        with_decoded_text, "struct<ids: array<int>, decoded: string>"
    )(encode(text_col, model))


def make_batch_decoder(model: PieceModel) -> Callable[[pa.Array], list[str]]:
    """Build the function that `decode` applies to a batch of token id lists."""
    surfaces = pa.array(surface_bytes(model), pa.binary())
    is_control = np.array(model.kinds) == CONTROL
    starts_word = [
        kind == NORMAL and piece.startswith(" ")
        for piece, kind in zip(model.pieces, model.kinds)
    ]

    def decode_batch(id_lists: pa.Array) -> list[str]:
        ids, offsets = from_lists(id_lists)
        # A multi-byte character never spans a control token, so decode the segments between them separately.
        boundaries = np.union1d(offsets, np.flatnonzero(is_control[ids]) + 1)
        segments = to_utf8_bytes(
            pc.binary_join(to_list_array(surfaces.take(ids), boundaries), b"")
        )
        texts = []
        for start, stop in pairwise(np.searchsorted(boundaries, offsets)):
            non_empty = [index for index in range(start, stop) if segments[index]]
            text = "".join(_decode_utf8_lossy(segments[index]) for index in non_empty)
            texts.append(
                text[1:]
                if non_empty
                and model.adds_leading_space
                and starts_word[ids[boundaries[non_empty[0]]]]
                else text
            )
        return texts

    return decode_batch


def surface_bytes(model: PieceModel) -> list[bytes]:
    """Return the bytes that each token id decodes to."""
    special_surfaces = {CONTROL: "", UNKNOWN: model.unknown_surface}
    return [
        (
            bytes([int(piece.strip("<>"), 16)])
            if kind == BYTE
            else special_surfaces.get(kind, piece).encode()
        )
        for piece, kind in zip(model.pieces, model.kinds)
    ]


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
