"""Load a SentencePiece model as a table of pieces with additive costs for shortest-path search."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"

# Each merge is bit-packed into one integer sort key: rank, then position, then a tie-breaker.
POSITION_SHIFT, _RANK_SHIFT = 21, 42

# Appending these protobuf fields to a serialised model disables character mapping, the dummy
# prefix and whitespace collapsing, for text that is already normalised.
_NO_NORMALISATION = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"


@dataclass(frozen=True)
class Vocabulary:
    """A unigram or BPE model with byte fallback, so it can encode any text.

    Pieces are stored with plain spaces, which leaves `SPACE_MARK` free for use as a separator.
    """

    model: bytes

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a model file on the driver; tasks receive the serialised bytes."""
        vocabulary = cls(Path(path).read_bytes())
        if not all(map(vocabulary.processor().is_byte, vocabulary.byte_ids)):
            raise ValueError(f"{path} has no byte fallback")
        return vocabulary

    def processor(self, normalise: bool = True) -> SentencePieceProcessor:
        """Create a `SentencePieceProcessor` for this model."""
        return SentencePieceProcessor(
            model_proto=self.model + _NO_NORMALISATION * (not normalise)
        )

    @cached_property
    def byte_ids(self) -> list[int]:
        """The token ID of each byte value."""
        return self.processor().piece_to_id(
            [f"<0x{value:02X}>" for value in range(256)]
        )

    @cached_property
    def surfaces(self) -> list[bytes]:
        """The decoded bytes of each token ID; empty for control tokens."""
        processor = self.processor()
        surfaces = [
            (
                processor.decode([piece_id]).encode()
                if processor.is_control(piece_id) or processor.is_unknown(piece_id)
                else processor.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            )
            for piece_id in range(len(processor))
        ]
        for value, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([value])
        return surfaces

    @cached_property
    def pieces(self) -> pa.Table:
        """A table of the pieces the encoder can emit: `piece, piece_id, cost`.

        For a unigram model, the cost is the negative log probability. For BPE, it is the list of
        merges that build the piece. Greedy BPE always applies the highest-priority merge available,
        so its result is the path whose combined, sorted merges are lexicographically smallest.
        """
        processor = self.processor()
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_token_checks)
        }
        costs = {
            piece: -processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        if not _is_unigram(processor):
            rank_by_cost = {
                cost: rank for rank, cost in enumerate(sorted(set(costs.values())))
            }
            rank_by_piece = {piece: rank_by_cost[cost] for piece, cost in costs.items()}
            costs = {piece: _trace_merges(piece, rank_by_piece) for piece in ids}
        id_array = pa.array(ids.values(), pa.int32())
        table = pa.table(
            {"piece": list(ids), "piece_id": id_array, "cost": list(costs.values())}
        )
        return table.drop_null()

    @cached_property
    def inner_pairs(self) -> np.ndarray:
        """A mask of character pairs that can be adjacent within a piece, indexed by `256 * a + b`.

        `a` and `b` are the characters' last bytes, so it allows false positives but no false negatives.
        """
        allowed = np.zeros(256 * 256, bool)
        for piece in self.pieces["piece"].to_pylist():
            for a, b in pairwise(piece):
                allowed[256 * a.encode()[-1] + b.encode()[-1]] = True
        return allowed


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which other model types don't support."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _trace_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the BPE merges that build `piece` from its characters, or None if it is unreachable.

    A merge with higher priority than the one that enabled it is applied immediately, so it
    inherits that merge's sort key and uses its own rank as the tie-breaker.
    """
    boundaries = list(range(len(piece) + 1))
    merges = []
    max_sort_key = 0
    while len(boundaries) > 2:
        candidates = [
            (ranks[piece[start:end]], end, middle)
            for start, middle, end in zip(
                boundaries, boundaries[1:], boundaries[2:], strict=False
            )
            if piece[start:end] in ranks
        ]
        if not candidates:
            return None
        rank, end, middle = min(candidates)
        boundaries.remove(middle)
        sort_key = rank << _RANK_SHIFT | end << POSITION_SHIFT
        merges.append(sort_key if sort_key > max_sort_key else max_sort_key + rank + 1)
        max_sort_key = max(max_sort_key, sort_key)
    return merges
