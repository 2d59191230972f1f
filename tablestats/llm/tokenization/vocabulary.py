"""Load the vocabulary and tokenizer settings from a SentencePiece model file."""

import os
from dataclasses import dataclass
from pathlib import Path

from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE_MARK = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary, with the whitespace marker replaced by plain spaces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    """The byte-fallback token ID for each byte value, used for out-of-vocabulary characters."""
    surfaces: list[bytes]
    """The decoded bytes for each token ID; empty for control tokens."""
    begin_id: int
    end_id: int
    leading_space: bool
    """Whether encoding prepends a space (the dummy prefix) to each text and decoding strips it."""


def read_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Read a model from the submitting machine's filesystem, defaulting to `DEFAULT_MODEL` in $TOKENIZER_DIR.

    Raise ValueError for models whose token IDs cannot be reproduced exactly.
    """
    if model_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    path = Path(model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    model = ModelProto.FromString(path.read_bytes())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    types = ModelProto.SentencePiece
    unsupported = {
        "is not of the merge type": trainer.model_type != trainer.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites characters": normalizer.precompiled_charsmap
        or model.denormalizer_spec.precompiled_charsmap,
        "removes white space": normalizer.remove_extra_whitespaces,
        "does not mark spaces before words": trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "has user-defined or unused pieces": any(
            p.type in (types.USER_DEFINED, types.UNUSED) for p in model.pieces
        ),
        "has no begin or end id": min(trainer.bos_id, trainer.eos_id) < 0,
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} {' and '.join(reasons)}")

    ids = {}
    scores = {}
    byte_ids = [0] * 256
    surfaces = []
    for token_id, entry in enumerate(model.pieces):
        if entry.type == types.NORMAL:
            piece = entry.piece.replace(SPACE_MARK, " ")
            ids[piece], scores[piece] = token_id, entry.score
            surfaces.append(piece.encode())
        elif entry.type == types.BYTE:
            surfaces.append(
                bytes.fromhex(entry.piece.removeprefix("<0x").removesuffix(">"))
            )
            byte_ids[surfaces[-1][0]] = token_id
        else:
            surfaces.append(
                trainer.unk_surface.encode() if entry.type == types.UNKNOWN else b""
            )
    return Vocabulary(
        ids,
        scores,
        byte_ids,
        surfaces,
        trainer.bos_id,
        trainer.eos_id,
        normalizer.add_dummy_prefix,
    )
