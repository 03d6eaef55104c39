"""Array representation of a SentencePiece model, with a BPE compatibility check for adjacent pieces."""

from __future__ import annotations

import numpy as np
import sentencepiece

SPACE_MARK = "▁".encode()
_UNIGRAM, _BPE = 1, 2


class PieceModel:
    """The vocabulary of a unigram or BPE model, with the whitespace marker replaced by a plain space.

    The ``sentencepiece`` library is used only for piece strings, scores and types, and for text normalisation.
    """

    def __init__(self, proto: bytes) -> None:
        self.proto = proto
        processor = self.library()
        trainer_spec = _fields(dict(_fields(proto)).get(2, b""))
        model_type = dict(trainer_spec).get(3, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models cut text into pieces")
        if any(
            field_number == 1 and dict(_fields(piece)).get(3) in (4, 5)
            for field_number, piece in _fields(proto)
        ):
            raise ValueError("user-defined and unused pieces are not supported")
        self.is_bpe = model_type == _BPE
        self.unknown = processor.unk_id()
        self.adds_space = processor.normalize("a").encode().startswith(SPACE_MARK)

        ids = range(processor.get_piece_size())
        pieces = [processor.id_to_piece(piece_id) for piece_id in ids]
        self.scores = np.array([processor.get_score(piece_id) for piece_id in ids])
        byte_to_id = {
            int(pieces[piece_id][1:-1], 16): piece_id
            for piece_id in ids
            if processor.is_byte(piece_id)
        }
        self.byte_ids = (
            np.array([byte_to_id[byte] for byte in range(256)]) if byte_to_id else None
        )
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        piece_to_id = {
            pieces[i].replace("▁", " "): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }

        # Decoded bytes for each id. Control pieces decode to an empty string.
        self.surfaces = [b""] * len(ids)
        self.surfaces[self.unknown] = processor.decode([self.unknown]).encode()
        for byte, piece_id in byte_to_id.items():
            self.surfaces[piece_id] = bytes([byte])
        for piece, piece_id in piece_to_id.items():
            self.surfaces[piece_id] = piece.encode()

        if self.is_bpe:
            self.merges = _MergeRules(piece_to_id, self.scores)
            piece_to_id = {
                piece: piece_id
                for piece, piece_id in piece_to_id.items()
                if self.merges.reachable[piece_id]
            }
        self.ids = np.array(sorted(piece_to_id.values(), key=self.surfaces.__getitem__))
        self.texts = np.array([self.surfaces[piece_id] for piece_id in self.ids])
        self.sizes = np.strings.str_len(self.texts)
        # Two bytes that are never adjacent within a piece always have a piece boundary between them.
        self.neighbours = np.zeros((256, 256), bool)
        piece_bytes = self.texts.view(np.uint8).reshape(len(self.ids), -1)
        in_piece = np.arange(1, piece_bytes.shape[1]) < self.sizes[:, None]
        self.neighbours[piece_bytes[:, :-1][in_piece], piece_bytes[:, 1:][in_piece]] = (
            True
        )

    def library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.proto)


class _MergeRules:
    """The BPE merge sequence for each piece: highest-scoring merge first, leftmost on ties.

    A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of
    its own text. This reduces encoding to finding a path through the lattice of all matches.
    """

    def __init__(self, piece_to_id: dict[str, int], scores: np.ndarray) -> None:
        vocab_size = len(scores)
        max_length = max(map(len, piece_to_id))
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in piece_to_id.items()
        }
        self.reachable = np.zeros(vocab_size, bool)
        # Indexed by piece id and merge step: the next merge's score, and the current first and last symbols.
        self._next = np.full((vocab_size, max_length), -np.inf, np.float32)
        self._first, self._last = np.zeros((2, vocab_size, max_length), np.int32)
        merge_scores = {}
        for piece, piece_id in piece_to_id.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step], self._last[piece_id, step] = (
                    piece_to_id.get(symbols[0], 0),
                    piece_to_id.get(symbols[-1], 0),
                )
                pair_scores = [
                    piece_scores.get(left + right, -np.inf)
                    for left, right in zip(symbols, symbols[1:])
                ]
                best_score = max(pair_scores, default=-np.inf)
                if best_score == -np.inf:
                    break
                self._next[piece_id, step], index = best_score, pair_scores.index(
                    best_score
                )
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self.reachable[piece_id] = len(symbols) == 1
            for split in range(1, len(piece)):
                if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                    merge_scores[
                        piece_to_id[piece[:split]] * vocab_size
                        + piece_to_id[piece[split:]]
                    ] = piece_scores[piece]
        self._size = vocab_size
        self._joins = np.array([*sorted(merge_scores), vocab_size * vocab_size])
        self._join_scores = np.array(
            [*(merge_scores[key] for key in sorted(merge_scores)), -np.inf], np.float32
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair, whether BPE completes both pieces without merging across their boundary."""
        pairs, pair_ids = np.unique(
            left.astype(np.int64) * self._size + right, return_inverse=True
        )
        left, right = (
            piece_ids * self._next.shape[1]
            for piece_ids in np.divmod(pairs, self._size)
        )
        is_compatible = np.ones(len(pairs), bool)
        active_pairs = np.arange(len(pairs))
        while len(active_pairs):
            boundary_keys = self._last.take(left).astype(
                np.int64
            ) * self._size + self._first.take(right)
            indices = np.searchsorted(self._joins, boundary_keys)
            boundary_scores = np.where(
                self._joins[indices] == boundary_keys,
                self._join_scores[indices],
                -np.inf,
            )
            left_scores = self._next.take(left)
            right_scores = self._next.take(right)
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_compatible[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left_first = left_scores >= right_scores
            active_pairs = active_pairs[is_active]
            left = (left + left_first)[is_active]
            right = (right + ~left_first)[is_active]
        return is_compatible[pair_ids]


def _fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into (field number, value) pairs, to read settings the library does not expose."""
    fields, offset = [], 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value |= (message[offset] & 0x7F) << shift
            offset, shift = offset + 1, shift + 7
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields.append((field_number, read_varint()))
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields.append((field_number, message[offset : offset + size]))
            offset += size
    return fields
