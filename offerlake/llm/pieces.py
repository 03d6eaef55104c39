"""SentencePiece encoding and decoding, using a suffix array to match pieces.

Each batch is split at boundaries no piece can cross. The segments are deduplicated, concatenated and indexed
by a suffix array, and binary search finds each piece's occurrences. These form the edges of a lattice,
which are sorted by position and relaxed from left to right, vectorised across segments. Unigram models
use the highest-scoring (Viterbi) path; BPE models use the unique path whose adjacent pieces are all
BPE-compatible. Both produce the same ids as the ``sentencepiece`` library.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import (
    balanced_slices,
    distinct,
    list_array,
    list_parts,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    run_offsets,
    run_starts,
    run_sums,
    suffix_array,
)
from offerlake.llm.piece_model import SPACE_MARK, PieceModel
from offerlake.llm.texts import (
    UTF8_CONTINUATION,
    TextBlock,
    with_block_columns,
    to_text_block,
)
from offerlake.llm.vocabularies import read_vocabulary

MODEL_FILE = "piece_bpe_32k.model"
BATCH_BYTES = 2 << 20
INDEX_BYTES = 1 << 18

# As in sentencepiece, an out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# Once only a few long segments remain, a step has too few edges to amortise the NumPy call overhead.
_MIN_EDGES_PER_STEP = 256
_EDGES_PER_BATCH = 1 << 15
_IDS_PER_BATCH = 1 << 19


class _Edges(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


def encode(
    docs: DataFrame,
    text: str = "text",
    model_path: str | None = None,
    verify: bool = False,
) -> DataFrame:
    """Add ``piece_ids``, without BOS or EOS tokens. A null or empty text produces no ids.

    Out-of-vocabulary characters use byte fallback if the model has byte pieces, and the unknown id otherwise.
    With ``verify``, also add ``round_trips``, which indicates whether decoding the ids reproduces the text.
    It is false when normalisation changes the text, as it always does for a literal U+2581.
    """
    model = PieceModel(read_vocabulary(docs.sparkSession, model_path, MODEL_FILE))

    def encode_batches(batches: Iterator[TextBlock]) -> Iterator[dict]:
        normalize = model.library().normalize
        for batch in batches:
            normalized = to_text_block(
                pa.array(
                    [normalize(text).replace(SPACE_MARK, b" ") for text in batch],
                    pa.binary(),
                )
            )
            result = {"piece_ids": _encode(normalized, model)}
            if verify:
                result["round_trips"] = list(
                    map(bytes.__eq__, _decode(result["piece_ids"], model), batch)
                )
            yield result

    return with_block_columns(
        docs,
        text,
        encode_batches,
        "piece_ids array<int>" + ", round_trips boolean" * verify,
        BATCH_BYTES,
    )


def decode(
    encoded: DataFrame, ids_col: str = "piece_ids", model_path: str | None = None
) -> DataFrame:
    """Decode piece ids into a ``decoded`` column. A null list decodes to an empty string; control ids are skipped.

    Null and out-of-vocabulary ids are treated as the unknown id, and invalid UTF-8 is replaced with U+FFFD.
    """
    model = PieceModel(read_vocabulary(encoded.sparkSession, model_path, MODEL_FILE))

    def decode_batches(batches: Iterator[TextBlock]) -> Iterator[dict]:
        for batch in batches:
            id_lists = batch.columns["ids"]
            for rows in balanced_slices(list_parts(id_lists)[1], _IDS_PER_BATCH):
                yield {
                    "decoded": [
                        text.decode(errors="replace")
                        for text in _decode(id_lists[rows], model)
                    ]
                }

    return with_block_columns(
        encoded, F.lit(""), decode_batches, "decoded string", ids=F.col(ids_col)
    )


def _encode(texts: TextBlock, model: PieceModel) -> pa.ListArray:
    is_boundary = ~texts.marks(UTF8_CONTINUATION)
    is_boundary[1:] &= ~model.neighbours[texts.data[:-1], texts.data[1:]]
    segments, offsets = texts.segments(is_boundary)
    unique_segments, segment_ids = distinct(segments)

    chunks = balanced_slices(to_text_block(unique_segments).offsets, INDEX_BYTES)
    encoded_chunks = [
        _encode_segments(to_text_block(unique_segments[chunk]), model)
        for chunk in chunks
    ]
    encoded_segments = pa.concat_arrays(
        [pa.array([], pa.list_(pa.int32())), *encoded_chunks]
    )
    ids, segment_offsets = list_parts(encoded_segments.take(segment_ids))
    ids = ids.to_numpy()
    offsets = segment_offsets[offsets]
    if model.byte_ids is None:
        # Collapse consecutive unknown ids into one, matching sentencepiece.
        keep_mask = np.append(run_starts(ids) | (ids != model.unknown), True)
        keep_mask[offsets] = True
        ids = ids[keep_mask[:-1]]
        offsets = sizes_to_offsets(run_sums(keep_mask, offsets))
    return list_array(ids, offsets)


def _encode_segments(segments: TextBlock, model: PieceModel) -> pa.ListArray:
    # No piece contains a NUL byte, so NUL-terminating each segment stops matches from spanning segments.
    text = np.insert(segments.data, segments.offsets[1:], 0)
    segment_offsets = sizes_to_offsets(segments.sizes + 1)
    is_char_start = np.insert(
        ~segments.marks(UTF8_CONTINUATION), segments.offsets[1:], True
    )
    edges = _add_unknown_edges(
        _find_piece_matches(text, model), is_char_start, segment_offsets, model
    )

    pos_in_segment = concat_ranges(
        np.zeros(len(segments), np.int64), segments.sizes + 1
    )
    order = np.argsort(
        (pos_in_segment[edges.end] * len(text) + edges.end) * 256
        + edges.start
        - edges.end
    )
    edges = _Edges(*(values[order] for values in edges))
    backpointers = _relax(
        edges, run_offsets(pos_in_segment[edges.end]), len(text), model
    )

    on_path = np.zeros(len(text), bool)
    nodes = segment_offsets[1:] - 1
    while len(nodes := nodes[backpointers[nodes] >= 0]):
        on_path[nodes] = True
        nodes = edges.start[backpointers[nodes]]
    starts, ends, piece_ids = (values[backpointers[on_path]] for values in edges)
    if model.byte_ids is not None:
        sizes = np.where(piece_ids == model.unknown, ends - starts, 1)
        starts = concat_ranges(starts, sizes)
        piece_ids = np.repeat(piece_ids, sizes)
        piece_ids = np.where(
            piece_ids == model.unknown, model.byte_ids[text[starts]], piece_ids
        )
    return list_array(
        piece_ids.astype(np.int32), np.searchsorted(starts, segment_offsets)
    )


def _find_piece_matches(text: np.ndarray, model: PieceModel) -> _Edges:
    """Return a lattice edge for every occurrence of every piece."""
    suffix_starts = suffix_array(text)
    width = model.texts.itemsize + 1
    prefixes = (
        sliding_window_view(np.append(text, np.zeros(width, np.uint8)), width)[
            suffix_starts
        ]
        .view(f"S{width}")
        .ravel()
    )
    lower_bounds = np.searchsorted(prefixes, model.texts)
    counts = (
        np.searchsorted(prefixes, np.strings.add(model.texts, b"\xff")) - lower_bounds
    )
    starts = suffix_starts[concat_ranges(lower_bounds, counts)]
    return _Edges(
        starts, starts + np.repeat(model.sizes, counts), np.repeat(model.ids, counts)
    )


def _add_unknown_edges(
    edges: _Edges,
    is_char_start: np.ndarray,
    segment_offsets: np.ndarray,
    model: PieceModel,
) -> _Edges:
    """Add an edge for each out-of-vocabulary character, so that every segment has a path."""
    is_char_start[segment_offsets[:-1]] = True
    char_starts = np.flatnonzero(is_char_start)
    char_ends = np.zeros(len(is_char_start), np.int64)
    char_ends[char_starts[:-1]] = char_starts[1:]
    char_ends[segment_offsets[1:] - 1] = 0
    char_ends[edges.start[char_ends[edges.start] == edges.end]] = 0
    starts = np.flatnonzero(char_ends)
    unknown_edges = (starts, char_ends[starts], np.full(len(starts), model.unknown))
    return _Edges(*map(np.append, edges, unknown_edges))


def _relax(
    edges: _Edges, step_offsets: np.ndarray, n_nodes: int, model: PieceModel
) -> np.ndarray:
    """Return each position's backpointer: the last edge of the best path from its segment's start, or -1 if none."""
    backpointers = np.full(n_nodes, -1)
    best_scores = np.zeros(n_nodes, np.float32)
    scores = model.scores.astype(np.float32)
    scores[model.unknown] = scores[model.ids].min() - _UNKNOWN_PENALTY
    step_offsets = step_offsets[
        : np.flatnonzero(np.diff(step_offsets) >= _MIN_EDGES_PER_STEP).max(initial=-1)
        + 2
    ]
    for lo, hi in zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()):
        starts, ends, piece_ids = (values[lo:hi] for values in edges)
        if model.is_bpe:
            prev_edges = backpointers[starts]
            is_best = prev_edges < 0
            has_prev = prev_edges >= 0
            is_best[has_prev] = model.merges.stay_apart(
                edges.piece[prev_edges[has_prev]], piece_ids[has_prev]
            )
        else:
            path_scores = best_scores[starts] + scores[piece_ids]
            node_offsets = run_offsets(ends)
            best_scores[ends[node_offsets[:-1]]] = np.maximum.reduceat(
                path_scores, node_offsets[:-1]
            )
            is_best = path_scores == best_scores[ends]
        best_edges = np.flatnonzero(is_best)
        # Edges ending at the same position are sorted longest first, so ties go to the longest piece.
        best_edges = best_edges[run_starts(ends[best_edges])]
        backpointers[ends[best_edges]] = lo + best_edges

    node_offsets = run_offsets(edges.end)
    incoming = np.zeros((2, n_nodes), np.int64)
    incoming[:, edges.end[node_offsets[:-1]]] = node_offsets[:-1], np.diff(node_offsets)
    for lo in range(step_offsets[-1], len(edges.end), _EDGES_PER_BATCH):
        edge_ids = np.arange(lo, min(lo + _EDGES_PER_BATCH, len(edges.end)))
        if model.is_bpe:
            _relax_bpe_edges(edges, edge_ids, incoming, backpointers, model)
        else:
            _relax_unigram_edges(edges, edge_ids, scores, best_scores, backpointers)
    return backpointers


def _relax_bpe_edges(
    edges: _Edges,
    edge_ids: np.ndarray,
    incoming: np.ndarray,
    backpointers: np.ndarray,
    model: PieceModel,
) -> None:
    """Relax ``edge_ids`` sequentially. ``incoming`` holds each position's first incoming edge and in-degree.

    Each edge's compatibility with every possible predecessor is precomputed, so the loop only does lookups.
    """
    first_edges, counts = incoming[:, edges.start[edge_ids]]
    is_compatible = model.merges.stay_apart(
        edges.piece[concat_ranges(first_edges, counts)],
        edges.piece[edge_ids][sizes_to_run_ids(counts)],
    ).tolist()
    offsets = sizes_to_offsets(counts)[:-1] - first_edges
    backpointer_view = memoryview(backpointers)
    for edge_id, start, end, offset in np.column_stack(
        [edge_ids, edges.start[edge_ids], edges.end[edge_ids], offsets]
    ).tolist():
        if backpointer_view[end] < 0 and (
            backpointer_view[start] < 0
            or is_compatible[offset + backpointer_view[start]]
        ):
            backpointer_view[end] = edge_id


def _relax_unigram_edges(
    edges: _Edges,
    edge_ids: np.ndarray,
    scores: np.ndarray,
    best_scores: np.ndarray,
    backpointers: np.ndarray,
) -> None:
    """Relax ``edge_ids`` sequentially, in single precision to match ``sentencepiece``."""
    for edge_id, start, end, score in zip(
        edge_ids,
        edges.start[edge_ids],
        edges.end[edge_ids],
        scores[edges.piece[edge_ids]],
    ):
        path_score = best_scores[start] + score
        if backpointers[end] < 0 or path_score > best_scores[end]:
            best_scores[end], backpointers[end] = path_score, edge_id


def _decode(id_lists: pa.ListArray, model: PieceModel) -> Iterator[bytes]:
    ids, offsets = list_parts(id_lists)
    ids = ids.fill_null(model.unknown).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown)
    surfaces = to_text_block(pa.array(model.surfaces, pa.large_binary()).take(ids))
    texts = TextBlock(surfaces.raw, surfaces.offsets[offsets])
    return (text.removeprefix(b" ") if model.adds_space else text for text in texts)
