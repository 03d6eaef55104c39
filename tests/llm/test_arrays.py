"""Test the executor-side array and index primitives against naive reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm.arrays import (
    balanced_slices,
    merge_spans,
    sizes_to_offsets,
    suffix_array,
    rebatch_by_key,
)
from offerlake.llm.decontamination import FmIndex
from offerlake.llm.run_length_index import RunLengthIndex
from offerlake.llm.texts import WHITE_SPACE, WordSpans, to_text_block
from tests.llm.support import split_on_whitespace

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=200))
def test_suffix_array_matches_naive_sort(symbols):
    assert suffix_array(np.array(symbols, int)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@no_deadline
@given(
    st.lists(st.integers(0, 3), max_size=150),
    st.lists(st.integers(1, 4), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    index = FmIndex(np.array(text, int), alphabet=5)
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


collected_text = st.tuples(
    st.integers(0, 2), st.text("ab\x00", min_size=1, max_size=30)
)
collected_texts = st.lists(collected_text, min_size=1, max_size=6)


@no_deadline
@given(collected_texts, collected_texts)
def test_matching_statistics_returns_longest_match_within_collection(indexed, patterns):
    def to_index_inputs(pairs):
        return to_text_block(pa.array([text for _, text in pairs])), np.array(
            [collection_id for collection_id, _ in pairs]
        )

    def longest_match_length(collection_id, suffix):
        candidates = [
            text for indexed_id, text in indexed if indexed_id == collection_id
        ]
        return max(
            (
                size
                for size in range(min(len(suffix), 6) + 1)
                if any(suffix[:size] in t for t in candidates)
            ),
            default=0,
        )

    actual = RunLengthIndex(*to_index_inputs(indexed), longest=6).matching_statistics(
        *to_index_inputs(patterns)
    )
    assert actual.tolist() == [
        longest_match_length(collection_id, text[start:])
        for collection_id, text in patterns
        for start in range(len(text))
    ]


def test_long_matches_are_exact_across_many_similar_collections():
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(list("aaab"), size)) for size in rng.integers(1, 25, 8000)
    ]
    indexed, patterns = texts[:4000], texts[4000:]
    collection_ids = np.arange(4000) // 4
    index = RunLengthIndex(to_text_block(pa.array(indexed)), collection_ids, longest=7)
    is_match = (
        index.matching_statistics(
            to_text_block(pa.array(patterns)), collection_ids, shortest=7
        )
        == 7
    )
    assert is_match.tolist() == [
        start + 7 <= len(text)
        and any(
            text[start : start + 7] in candidate
            for candidate in indexed[4 * collection_id : 4 * collection_id + 4]
        )
        for collection_id, text in zip(collection_ids, patterns)
        for start in range(len(text))
    ]


@no_deadline
@given(st.lists(st.none() | st.text("aé \n\x0b ", max_size=8), max_size=8))
def test_word_spans_do_not_cross_text_boundaries(texts):
    words = WordSpans(to_text_block(pa.array(texts, pa.string())), WHITE_SPACE)
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert words.values.to_pylist() == [
        word.encode() for text in texts for word in split_on_whitespace(text)
    ]


@no_deadline
@given(st.lists(st.integers(0, 40), max_size=40))
def test_balanced_slices_cover_all_rows_with_bounded_size(sizes):
    slices = list(balanced_slices(sizes_to_offsets(np.array(sizes, int)), 20))
    assert [row for part in slices for row in range(len(sizes))[part]] == list(
        range(len(sizes))
    )
    assert all(sum(sizes[part]) <= 50 or part.stop - part.start == 1 for part in slices)


def test_merges_adjacent_and_overlapping_spans():
    starts, ends = merge_spans(np.array([9, 0, 3, 1]), np.array([10, 3, 5, 2]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [5, 10])


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2, 2], [3])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ] == [[1, 1, 1], [2, 2, 2], [3]]


def test_match_next_to_unknown_byte_does_not_exceed_indexed_text_length():
    index = RunLengthIndex(to_text_block(pa.array(["a"])), np.array([0]), longest=6)
    assert index.matching_statistics(
        to_text_block(pa.array(["aa\x00"])), np.array([0])
    ).tolist() == [1, 1, 0]
