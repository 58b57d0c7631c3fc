"""The pieces of an existing subword vocabulary, as a lattice over text.

Pieces are matched on the text itself, with a space where the vocabulary has its mark for
one. A character that no piece covers falls back to the pieces of its UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """``ids`` by piece; ``prefixes`` gives the score of each piece, and minus infinity for
    what only begins one; ``byte_ids`` by byte; ``texts`` in UTF-8 by id."""

    ids: dict[str, int]
    prefixes: dict[str, float]
    byte_ids: list[int]
    texts: list[bytes]
    max_chars: int
    unknown_score: float

    def segments(self) -> re.Pattern:
        """Pieces hold spaces only at their start, and line ends not at all: none crosses these segments."""
        return re.compile(r"\x20*[^\x20\n]+|\n|\x20+")


def model_file(path: str | None = None) -> str:
    """``path``, or else the standard model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte fallback."""
    model = SentencePieceProcessor(model_file=model_file(path))
    ids, scores, texts, byte_ids = {}, {}, [], [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace(SPACE_MARK, " ")
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            ids[piece], scores[piece] = i, model.get_score(i)
            texts.append(piece.encode())
    if any(" " in piece.lstrip(" ") or "\n" in piece for piece in ids):
        raise ValueError("pieces with a space or a line end inside are not supported")
    prefixes = {piece[:n]: float("-inf") for piece in scores for n in range(1, len(piece))} | scores
    return Vocabulary(ids, prefixes, byte_ids, texts, max(map(len, ids)), min(scores.values()) - UNKNOWN_PENALTY)
