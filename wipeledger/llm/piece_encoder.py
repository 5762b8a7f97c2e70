"""Exact byte-pair encoding (BPE) by backtracking.

The BPE output is the unique segmentation in which every pair of adjacent pieces would re-encode to the same two
pieces. The encoder therefore takes the longest piece compatible with the previous one, and backtracks to shorter
pieces when it cannot continue. Failed positions are never revisited, which keeps the search linear.
"""

from array import array
from functools import cache, lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa

from wipeledger.llm.batches import (
    split_bytes,
    from_lists,
    lengths_to_offsets,
    to_list_array,
    to_utf8_bytes,
)
from wipeledger.llm.piece_model import BYTE, NORMAL, SPACE_MARK, PieceModel

MAX_CACHE_SIZE = 2**18


class PieceEncoder:
    """A per-task BPE encoder that holds the Aho-Corasick automaton and result caches."""

    def __init__(self, model: PieceModel):
        self._prefix = b" " * model.adds_leading_space
        self._first_byte_id = model.kinds.index(BYTE)
        self._ids = {
            piece: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if model.kinds[piece_id] == NORMAL
        }
        self._ranks = {
            piece: -model.scores[piece_id]
            for piece, piece_id in self._ids.items()
            if len(piece) > 1
        }
        self._matcher = ahocorasick.Automaton()
        for piece in self._ranks:
            self._matcher.add_word(piece, piece)
        self._matcher.make_automaton()
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[:, 0x80:0xC0] = True
        for byte_pair in {
            pair for piece in self._ranks for pair in pairwise(piece.encode())
        }:
            self._may_join[byte_pair] = True
        self._merge_steps = cache(self._merge_steps)
        self._next_shorter = cache(self._next_shorter)
        self._may_follow = lru_cache(MAX_CACHE_SIZE)(self._may_follow)
        self._packed_ids = lru_cache(MAX_CACHE_SIZE)(self._packed_ids)

    def normalise(self, texts: pa.Array) -> list[bytes]:
        """Replace space marks with spaces and add the model's leading space, if any. Only that shifts characters."""
        return [
            text and self._prefix + text.replace(SPACE_MARK.encode(), b" ")
            for text in to_utf8_bytes(texts)
        ]

    def encode(self, normalised_texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without BOS and EOS, and each text's offset into them.

        Texts are first split between adjacent bytes that no piece spans, so a repeated word is encoded only once.
        """
        data = np.frombuffer(b"".join(normalised_texts), np.uint8)
        text_starts = lengths_to_offsets([len(text) for text in normalised_texts])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = split_bytes(data, boundaries).dictionary_encode()
        packed_ids = list(map(self._packed_ids, to_utf8_bytes(segments.dictionary)))
        ids_by_segment = to_list_array(
            np.frombuffer(b"".join(packed_ids), np.int32),
            lengths_to_offsets(list(map(len, packed_ids))) // 4,
        )
        ids, segment_starts = from_lists(ids_by_segment.take(segments.indices))
        return ids, segment_starts[np.searchsorted(boundaries, text_starts)]

    def _packed_ids(self, segment: bytes) -> bytes:
        ids = array("i")
        for piece in self._search(segment.decode()):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._first_byte_id + byte for byte in piece.encode())
        return ids.tobytes()

    def _search(self, segment: str) -> list[str]:
        """Split a segment into its BPE pieces and unmerged characters."""
        longest_match = [*segment, ""]
        for last_pos, piece in self._matcher.iter(segment):
            longest_match[last_pos + 1 - len(piece)] = piece
        failed_bitset = bytearray(len(segment) // 8 + 1)
        pieces, pos, piece = [""], 0, longest_match[0]
        while piece:
            end = pos + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and self._may_follow(
                pieces[-1], piece
            ):
                pieces.append(piece)
                pos, piece = end, longest_match[end]
                continue
            while len(piece) == 1:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
            piece = self._next_shorter(piece)
        return pieces[1:]

    def _next_shorter(self, piece: str) -> str:
        prefix = piece[:-1]
        return (
            prefix
            if len(prefix) == 1 or prefix in self._ranks
            else self._next_shorter(prefix)
        )

    def _may_follow(self, left: str, right: str) -> bool:
        """Replay both pieces' merges and check that each merges fully and no merge crosses their boundary."""
        right_steps = self._merge_steps(right)
        if right_steps[-1][1] != right:
            return False
        if not left:
            return True
        left_steps = self._merge_steps(left)
        left_idx = right_idx = 0
        while True:
            left_rank, _, tail = left_steps[left_idx]
            right_rank, head, _ = right_steps[right_idx]
            boundary_rank = self._ranks.get(tail + head, inf)
            # On a rank tie, the leftmost merge is applied first.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_idx += 1
            elif left_rank < inf:
                left_idx += 1
            else:
                return True

    def _merge_steps(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on a piece's characters and return (next merge rank, first symbol, last symbol) for each step."""
        symbols, steps = list(piece), []
        while True:
            merges = (
                (self._ranks.get(a + b, inf), pos)
                for pos, (a, b) in enumerate(pairwise(symbols))
            )
            rank, pos = min(merges, default=(inf, 0))
            steps.append((rank, symbols[0], symbols[-1]))
            if rank == inf:
                return steps
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
