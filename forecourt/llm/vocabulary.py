"""Load public tokenizer vocabularies. Each is read once, on the driver."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import sentencepiece

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

SPACE_MARK = "▁"


def _resolve_vocabulary_path(path: str | None, default_name: str) -> str:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a vocabulary file, or set TOKENIZER_DIR to hold {default_name}"
        )
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


def read_byte_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a byte-level BPE vocabulary in tiktoken format: base64 tokens with their ranks."""
    lines = Path(_resolve_vocabulary_path(path, BYTE_RANKS)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@dataclass(frozen=True)
class SentencePieceVocabulary:
    """A SentencePiece vocabulary with byte fallback.

    `ids` maps regular pieces to ids, with `SPACE_MARK` replaced by a space. `surfaces` holds the
    decoded bytes of each id. `prefix` is what the model prepends to a text: a space or an empty
    string. The model's normalization is not applied because it is irreversible.
    """

    ids: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    surfaces: list[bytes]
    prefix: str

    @classmethod
    def read(cls, path: str | None = None) -> SentencePieceVocabulary:
        model = sentencepiece.SentencePieceProcessor(
            model_file=_resolve_vocabulary_path(path, PIECE_MODEL)
        )
        all_ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("a model without byte fallback cannot encode every text")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in all_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        surfaces = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces[model.unk_id()] = "\ufffd".encode()
        return cls(
            ids,
            [model.get_score(piece_id) for piece_id in all_ids],
            byte_ids,
            [surfaces.get(piece_id, b"") for piece_id in all_ids],
            " " if model.normalize("a").startswith(SPACE_MARK) else "",
        )
