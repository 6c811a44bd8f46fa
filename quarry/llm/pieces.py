"""The vocabulary of a SentencePiece model file."""

from __future__ import annotations

from dataclasses import dataclass

from sentencepiece import sentencepiece_model_pb2 as model_format

MARK = "▁"  # stands for a space, and for the start of a text


@dataclass(frozen=True)
class Vocabulary:
    scores: dict[str, float]  # by piece: learned and user-defined pieces
    ids: dict[str, int]
    bytes: dict[int, int]     # id by byte value, for characters without a piece
    unknown: int
    merges: bool              # pieces were learned by merging pairs (BPE), not as a unigram model
    prefix: bool              # a text starts with a mark of its own
    squeeze: bool             # runs of spaces become one and the ends are trimmed

    @property
    def longest(self) -> int:
        return max(map(len, self.scores), default=1)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a model file.  Models that rewrite characters by a compiled table are refused,
    as their texts could not be restored."""
    model = model_format.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    if model.normalizer_spec.precompiled_charsmap:
        raise ValueError("only models with the identity normaliser can be used")
    kinds = model_format.ModelProto.SentencePiece
    ordinary = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
    return Vocabulary(
        scores={p: score for p, (_, score) in ordinary.items()}, ids={p: i for p, (i, _) in ordinary.items()},
        bytes={int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE},
        unknown=next((i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN), 0),
        merges=model.trainer_spec.model_type == model_format.TrainerSpec.BPE,
        prefix=model.normalizer_spec.add_dummy_prefix, squeeze=model.normalizer_spec.remove_extra_whitespaces)
