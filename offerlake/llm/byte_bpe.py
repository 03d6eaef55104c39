"""An executor-side byte-level BPE tokenizer that encodes text chunks and repairs the tokens at their boundaries."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from offerlake.llm.arrays import (
    binary_array,
    distinct,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    run_sums,
)
from offerlake.llm.texts import UTF8_CONTINUATION, TextBlock, to_text_block
from offerlake.llm.token_counts import safe_split_mask

# Splitting a text only affects byte-level pre-tokenization within this many bytes of the split point.
BOUNDARY_CONTEXT = 4

# Vectorized merging is quadratic in piece length, so longer pieces fall back to the library's priority queue.
_LONG_PIECE = 64
# The byte-level pre-tokenizer regex, for text mapped to ASCII placeholders with NUL terminating each word.
_PRETOKENIZE_PATTERN = re.compile(
    rb"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?0+| ?[!']+|[ \n]+(?![^ \n\0])|[ \n]+"
)
# Bytes that a byte-level vocabulary represents as themselves. The rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE else 256 + _NON_PRINTABLE.index(byte))
    for byte in range(256)
)


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts. The ids of text ``i`` are ``ids[offsets[i] : offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> Tokens:
        sizes = np.diff(self.offsets)[indices]
        return Tokens(
            self.ids[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def joined(self, group_offsets: np.ndarray) -> Tokens:
        """Concatenate the texts between each pair of consecutive ``group_offsets`` into one."""
        return Tokens(self.ids, self.offsets[group_offsets])

    def packed(self) -> pa.Array:
        return binary_array(self.ids, self.offsets * self.ids.itemsize)


class ByteBpe:
    """A lossless byte-level BPE tokenizer, loaded from a ``tokenizers`` file into arrays that are shipped to tasks."""

    def __init__(self, definition: bytes) -> None:
        settings = _validate_tokenizer_settings(json.loads(definition))
        vocab = settings["model"]["vocab"]
        self._definition = definition
        self.added = {
            token["content"].encode(): token["id"] for token in settings["added_tokens"]
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(_ALPHABET)}
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: content for content, token_id in self.added.items()}
        # A sentinel represents all out-of-vocabulary ids. It decodes to an empty string and never merges.
        self.unknown = max(id_to_bytes) + 1
        self.id_type = np.min_scalar_type(self.unknown)
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.unknown + 1)],
            pa.large_binary(),
        )
        self._sizes = to_text_block(self._spellings).sizes

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in settings["model"]["merges"]
        ]
        pair_keys = np.array(
            [*(vocab[left] << 32 | vocab[right] for left, right in merges), 1 << 62]
        )
        self._pairs = np.sort(pair_keys)
        self._ranks = np.argsort(pair_keys).astype(np.min_scalar_type(len(merges)))
        self._results = np.array(
            [vocab[left + right] for left, right in merges], self.id_type
        )
        self._byte_ids = np.array(
            [*(vocab[char] for char in _ALPHABET), self.unknown], self.id_type
        )
        self._byte_ranks = self._rank(self._byte_ids[:, None], self._byte_ids)

    def encode(self, texts: TextBlock) -> Tokens:
        """Encode each text independently. No token crosses an isolated space, so each distinct word is encoded once."""
        split_mask = safe_split_mask(texts, b" \n")
        for start, end in self._added_spans(texts):
            split_mask[start:end], split_mask[start], split_mask[end : end + 1] = (
                False,
                True,
                True,
            )
        words, text_offsets = texts.segments(split_mask)
        unique_words, word_idx = distinct(words)
        pieces, word_offsets = self._split(unique_words)
        unique_pieces, piece_idx = distinct(pieces)
        return (
            self._merged(unique_pieces)
            .take(piece_idx)
            .joined(word_offsets)
            .take(word_idx)
            .joined(text_offsets)
        )

    def decode(self, tokens: Tokens) -> TextBlock:
        token_bytes = to_text_block(self._spellings.take(tokens.ids))
        return TextBlock(token_bytes.raw, token_bytes.offsets[tokens.offsets])

    def unpack(self, packed: TextBlock) -> Tokens:
        return Tokens(
            packed.data.view(self.id_type), packed.offsets // self.id_type.itemsize
        )

    def repair(self, tokens: Tokens, boundaries: np.ndarray) -> Tokens:
        """Convert independently encoded chunks, meeting at token indices ``boundaries``, to the full-text encoding.

        A window around each boundary is re-encoded, doubling in size until each end either matches the
        original tokens for ``BOUNDARY_CONTEXT`` bytes or reaches the edge of its text. Every pair of adjacent
        tokens then comes from an encoding with sufficient context, and a token sequence is a valid BPE
        encoding if and only if every adjacent pair is.
        """
        if not len(boundaries):
            return tokens
        texts = self.decode(tokens)
        byte_offsets = sizes_to_offsets(self._sizes[tokens.ids])
        text_idx = np.searchsorted(tokens.offsets, boundaries, "right") - 1
        text_start = texts.offsets[text_idx]
        text_end = texts.offsets[text_idx + 1]
        radius = np.full(len(boundaries), 2 * BOUNDARY_CONTEXT)
        # A token may start inside a UTF-8 character, but windows must be character-aligned.
        aligned_idx = np.flatnonzero(
            np.append(texts.data, np.uint8(0))[byte_offsets] >> 6 != 0b10
        )
        aligned_offsets = byte_offsets[aligned_idx]
        boundary_offsets = byte_offsets[boundaries]
        converged: dict[tuple[int, int], np.ndarray] = {}
        while True:
            low = aligned_idx[
                np.searchsorted(
                    aligned_offsets,
                    np.maximum(boundary_offsets - radius, text_start),
                    "right",
                )
                - 1
            ]
            high = aligned_idx[
                np.searchsorted(
                    aligned_offsets, np.minimum(boundary_offsets + radius, text_end)
                )
            ]
            # Don't merge windows that are merely adjacent, since they may belong to different texts.
            first, last = merge_spans(low, high - 1)
            windows = list(zip(first.tolist(), (last + 1).tolist()))
            pending = np.flatnonzero([window not in converged for window in windows])
            if not len(pending):
                return _splice_tokens(
                    tokens, first, last + 1, [converged[window] for window in windows]
                )

            start = byte_offsets[first[pending]]
            end = byte_offsets[last[pending] + 1]
            reencoded = self.encode(
                TextBlock(
                    texts.data[concat_ranges(start, end - start)].tobytes(),
                    sizes_to_offsets(end - start),
                )
            )
            new_byte_offsets = sizes_to_offsets(self._sizes[reencoded.ids])
            shift = new_byte_offsets[reencoded.offsets[:-1]] - start
            is_match = np.ones(len(pending), bool)
            for edge, deltas in (
                (start, np.arange(BOUNDARY_CONTEXT)),
                (end, np.arange(-BOUNDARY_CONTEXT, 0)),
            ):
                positions = np.clip(
                    edge[:, None] + deltas, start[:, None], end[:, None] - 1
                )
                old_ids = tokens.ids[
                    np.searchsorted(byte_offsets, positions, "right") - 1
                ]
                new_ids = reencoded.ids[
                    np.searchsorted(
                        new_byte_offsets, positions + shift[:, None], "right"
                    )
                    - 1
                ]
                is_match &= (old_ids == new_ids).all(axis=1) | np.isin(
                    edge, texts.offsets
                )
            for i in np.flatnonzero(is_match).tolist():
                converged[windows[pending[i]]] = reencoded.ids[
                    reencoded.offsets[i] : reencoded.offsets[i + 1]
                ]
            radius[
                np.isin(
                    np.searchsorted(first, boundaries, "right") - 1, pending[~is_match]
                )
            ] *= 2

    def _added_spans(self, texts: TextBlock) -> Iterator[tuple[int, int]]:
        """Yield the byte spans of added tokens, which take precedence and use leftmost-longest matching."""
        if candidates := sorted(
            (content for content in self.added if content in texts.raw),
            key=len,
            reverse=True,
        ):
            pattern = re.compile(b"|".join(map(re.escape, candidates)))
            for start, end in pairwise(texts.offsets.tolist()):
                yield from (
                    match.span() for match in pattern.finditer(texts.raw, start, end)
                )

    def _is_added(self, strings: pa.Array) -> np.ndarray:
        return pc.is_in(strings, pa.array(list(self.added), strings.type)).to_numpy(
            zero_copy_only=False
        )

    def _split(self, strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize words, returning the pieces and each word's offsets into them."""
        words = to_text_block(strings)
        code_points, char_idx = distinct(
            np.frombuffer(words.raw.decode().encode("utf-32-le"), "<u4")
        )
        placeholders = np.fromiter(
            map(_ascii_placeholder, code_points.to_pylist()), np.uint8
        )[char_idx]
        char_starts = np.flatnonzero(np.append(~words.marks(UTF8_CONTINUATION), True))
        offsets = np.searchsorted(char_starts, words.offsets)
        placeholders[np.repeat(self._is_added(strings), np.diff(offsets))] = ord("a")
        sizes = np.fromiter(
            map(
                len,
                _PRETOKENIZE_PATTERN.findall(
                    np.insert(placeholders, offsets[1:], 0).tobytes()
                ),
            ),
            np.int64,
        )
        boundaries = char_starts[sizes_to_offsets(sizes)]
        return binary_array(words.raw, boundaries), np.searchsorted(
            boundaries, words.offsets
        )

    def _merged(self, strings: pa.Array) -> Tokens:
        """Apply vectorized BPE merges to all pieces, taking the lowest-rank pair first and the leftmost on ties.

        Pieces with the same token count form the rows of a matrix, padded at both ends. Rows with no merges
        left are finished. The rest shrink by one column and are batched with pieces of the next shorter length.
        """
        pieces = to_text_block(strings)
        is_added = self._is_added(strings)
        needs_fallback = is_added | (pieces.sizes > _LONG_PIECE)
        output_ids = np.full(len(pieces.raw), self.unknown, self.id_type)
        for row in np.flatnonzero(needs_fallback).tolist():
            piece_ids = (
                [self.added[pieces[row]]]
                if is_added[row]
                else self._merged_by_library(pieces[row])
            )
            output_ids[pieces.offsets[row] : pieces.offsets[row] + len(piece_ids)] = (
                piece_ids
            )

        sizes = np.where(needs_fallback, 0, pieces.sizes)
        starts = pieces.offsets[:0]
        ids = output_ids[:0]
        ranks = self._ranks[:0]
        for width in range(sizes.max(initial=0), 0, -1):
            new_starts = pieces.offsets[:-1][sizes == width]
            padded = np.full((len(new_starts), width + 2), len(_ALPHABET), np.uint16)
            padded[:, 1:-1] = pieces.data[new_starts[:, None] + np.arange(width)]
            starts = np.append(starts, new_starts)
            ids = np.append(ids, self._byte_ids[padded]).reshape(-1, width + 2)
            ranks = np.append(
                ranks, self._byte_ranks[padded, np.roll(padded, -1, 1)]
            ).reshape(ids.shape)

            pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(pos)), pos] < len(self._results)
            output_ids[starts[~can_merge, None] + np.arange(width)] = ids[
                ~can_merge, 1:-1
            ]
            starts = starts[can_merge]
            ids = ids[can_merge].ravel()
            ranks = ranks[can_merge].ravel()
            pos = pos[can_merge] + (width + 2) * np.arange(len(starts))
            ids[pos] = self._results[ranks[pos]]
            ranks[pos - 1], ranks[pos] = self._rank(ids[pos - 1], ids[pos]), self._rank(
                ids[pos], ids[pos + 2]
            )
            ids = np.delete(ids, pos + 1)
            ranks = np.delete(ranks, pos + 1)
        is_token = output_ids != self.unknown
        return Tokens(
            output_ids[is_token], sizes_to_offsets(run_sums(is_token, pieces.offsets))
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or one past the last rank if the pair has no merge rule."""
        pair_keys = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(self._pairs, pair_keys)
        return self._ranks[np.where(self._pairs[idx] == pair_keys, idx, -1)]

    def _merged_by_library(self, piece: bytes) -> list[int]:
        return [
            token.id
            for token in self._model.tokenize(
                piece.decode("latin-1").translate(_ALPHABET)
            )
        ]

    @cached_property
    def _model(self) -> tokenizers.models.Model:
        return tokenizers.Tokenizer.from_buffer(self._definition).model


def _ascii_placeholder(code_point: int) -> int:
    """Return an ASCII code point of the same pre-tokenizer class. Queries the library, as Unicode versions differ."""
    char = chr(code_point)
    pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    if char in f" '{ascii_letters}":
        return code_point
    return ord(
        next(
            (
                candidate
                for candidate in "a0!"
                if len(pre_tokenizer.pre_tokenize_str(candidate + char)) == 1
            ),
            "\n",
        )
    )


def _validate_tokenizer_settings(settings: dict) -> dict:
    """Return ``settings``, or raise ``ValueError`` if the tokenizer does not support chunk boundary repair."""
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    added_tokens = settings["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if model["type"] != "BPE" or not is_byte_level or settings["normalizer"]:
        raise ValueError(
            "only byte-level BPE with its own pattern and no normalizer can be encoded chunk by chunk"
        )
    unsupported = [
        (pre_tokenizer, "add_prefix_space"),
        (model, "dropout"),
        (model, "ignore_merges"),
    ]
    unsupported += [(model, "continuing_subword_prefix"), (model, "end_of_word_suffix")]
    unsupported += [
        (token, name)
        for token in added_tokens
        for name in ("lstrip", "rstrip", "single_word")
    ]
    if enabled := sorted({name for section, name in unsupported if section.get(name)}):
        raise ValueError(
            f"a tokenizer with {', '.join(enabled)} cannot be encoded chunk by chunk"
        )
    return settings


def _splice_tokens(
    tokens: Tokens, starts: np.ndarray, ends: np.ndarray, replacements: list[np.ndarray]
) -> Tokens:
    """Return ``tokens`` with each sorted span ``[starts[i], ends[i])`` replaced by ``replacements[i]``."""
    replacement_offsets = sizes_to_offsets(np.array([len(ids) for ids in replacements]))
    source_starts, sizes = np.zeros((2, 2 * len(starts) + 1), np.int64)
    source_starts[2::2], source_starts[1::2] = (
        ends,
        len(tokens.ids) + replacement_offsets[:-1],
    )
    sizes[::2], sizes[1::2] = np.append(starts, len(tokens.ids)) - source_starts[
        ::2
    ], np.diff(replacement_offsets)
    offset_shifts = replacement_offsets - sizes_to_offsets(ends - starts)
    ids = np.concatenate([tokens.ids, *replacements])[
        concat_ranges(source_starts, sizes)
    ]
    return Tokens(
        ids, tokens.offsets + offset_shifts[np.searchsorted(starts, tokens.offsets)]
    )
