"""Test chunked BPE against whole-text encoding by ``tokenizers``. The garbled texts are synthetic test data."""

import hashlib
import json
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from offerlake.llm import bpe, queries
from offerlake.llm.byte_bpe import ByteBpe
from offerlake.llm.texts import TextBlock, to_text_block
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_sorted,
    generate_text,
    read_table_rows,
    get_tokenizer_path,
)

FRAGMENTS = [
    *"  \n\t'!.=1aslé漢😀　  \0",
    "'ll",
    "'re",
    "the",
    "ing",
    "    ",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def definition():
    return Path(get_tokenizer_path(bpe.TOKENIZER_FILE)).read_bytes()


def reference_token_ids(definition, texts):
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def generate_random_texts(count, seed=0):
    rng = random.Random(seed)
    alphabets = (rng.sample(FRAGMENTS, rng.choice([2, 4, 8, 20])) for _ in range(count))
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(90))) for alphabet in alphabets
    ]


def split_into_chunks(text, chunk_bytes):
    return list(bpe.Chunker(chunk_bytes).cut(to_text_block(pa.array([text])))[0])


@pytest.mark.parametrize("cuts_per_character", [0.02, 0.1, 0.5])
def test_repairs_tokens_at_arbitrary_chunk_boundaries(definition, cuts_per_character):
    texts = [text.replace("<|endoftext|>", "") for text in generate_random_texts(6_000)]
    block = to_text_block(pa.array(texts))
    tokenizer = ByteBpe(definition)
    split_mask = np.random.default_rng(0).random(len(block.data)) < cuts_per_character
    boundaries = np.union1d(
        np.flatnonzero(split_mask & (block.data >> 6 != 2)), block.offsets
    )
    chunks = tokenizer.encode(TextBlock(block.raw, boundaries))
    text_chunk_offsets = np.searchsorted(boundaries, block.offsets)
    ids, offsets = tokenizer.repair(
        chunks.joined(text_chunk_offsets), np.delete(chunks.offsets, text_chunk_offsets)
    )
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(definition, texts)
    assert len(ids) < len(chunks.ids)


def test_encoding_matches_reference_across_unicode_planes(definition):
    rng = random.Random(0)
    code_points = [*range(0x3100), *rng.sample(range(0xE000, 0x110000), 4_000)]
    texts = [
        f"{rng.choice('a1! ')}{chr(code_point)}'s {chr(code_point) * 2}{rng.choice('e2?')}"
        for code_point in code_points
    ]
    ids, offsets = ByteBpe(definition).encode(
        to_text_block(pa.array([*texts, *generate_random_texts(2_000)]))
    )
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(definition, texts + generate_random_texts(2_000))


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_text(1, 3_000)
    standalone = split_into_chunks(passage, 128)
    embedded = split_into_chunks(
        f"{generate_text(2, 77)}{passage}{generate_text(3, 40)}", 128
    )
    assert b"".join(standalone).decode() == passage and len(standalone) > 80
    assert set(standalone[2:-1]) <= set(embedded)


def test_periodic_text_is_chunked_on_character_boundaries():
    chunks = split_into_chunks("漢" * 50_000, 128)
    assert max(map(len, chunks)) < 17 * 128 and all(
        set(chunk.decode()) == {"漢"} for chunk in chunks
    )


@pytest.mark.parametrize("chunk_bytes", [8, bpe.CHUNK_BYTES])
def test_duplicate_and_unique_texts_match_reference_and_round_trip(
    spark, definition, chunk_bytes
):
    passage = generate_text(1, 900)
    runs = ["=" * 40_001, " " * 30_000 + "a", "漢字" * 9_000, "<|endoftext|>" * 2_000]
    texts = [
        *EDGE_CASE_TEXTS,
        *runs,
        *generate_random_texts(1_000),
        *[passage] * 300,
        *(f"{generate_text(n, n)}{passage}é" for n in range(50)),
    ]
    rows = collect_sorted(
        bpe.decode(bpe.encode(corpus(spark, texts), chunk_bytes=chunk_bytes))
    )
    assert [row["token_ids"] for row in rows] == reference_token_ids(definition, texts)
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]


def test_passage_duplicated_across_partitions_is_encoded_once(spark, monkeypatch):
    encoded_bytes = spark.sparkContext.accumulator(0)

    class CountingByteBpe(ByteBpe):
        def encode(self, texts):
            encoded_bytes.add(len(texts.raw))
            return super().encode(texts)

    monkeypatch.setattr(bpe, "ByteBpe", CountingByteBpe)
    passage = generate_text(1, 20_000)
    docs = corpus(
        spark, [f"{generate_text(n, 20)} {passage}" for n in range(8)]
    ).repartition(8)
    assert len(bpe.encode(docs).collect()) == 8
    assert len(passage.encode()) < encoded_bytes.value < 1.7 * len(passage.encode())


def test_saturated_bitset_does_not_change_token_ids(spark, definition, monkeypatch):
    monkeypatch.setattr(bpe, "MOST_FILTER_BITS", 64)
    texts = [None, "", *(generate_text(n % 30, 200) for n in range(50))]
    assert [
        row["token_ids"] for row in collect_sorted(bpe.encode(corpus(spark, texts)))
    ] == reference_token_ids(definition, texts)


def test_invalid_utf8_is_encoded_as_replacement_character(spark, definition):
    docs = spark.range(2).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff b").cast("string").alias("text")
    )
    assert [
        row["token_ids"] for row in bpe.encode(docs).collect()
    ] == reference_token_ids(definition, ["a� b"] * 2)


def test_decoding_arbitrary_ids_matches_reference(spark, definition):
    rng = random.Random(0)
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    id_sequences = [
        [],
        [50_256, 99_999],
        *(rng.choices(range(300), k=8) for _ in range(500)),
    ]
    docs = spark.createDataFrame(
        list(enumerate([None, [64, None, -1], *id_sequences])),
        "doc_id long, token_ids array<int>",
    )
    expected = [
        "",
        "a",
        *reference_tokenizer.decode_batch(id_sequences, skip_special_tokens=False),
    ]
    assert [row["decoded"] for row in collect_sorted(bpe.decode(docs))] == expected


def test_rejects_lossy_tokenizers(definition):
    with pytest.raises(ValueError, match="only byte-level"):
        ByteBpe(Path(get_tokenizer_path("word_bpe_49k.json")).read_bytes())
    config = json.loads(definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="add_prefix_space"):
        ByteBpe(json.dumps(config).encode())


def test_round_trip_report_digests_match_reference(spark, sample_dir, definition):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = [
        (
            doc["doc_id"],
            len(ids),
            *(
                hashlib.sha256(raw).hexdigest()
                for raw in (packed, doc["text"].encode())
            ),
        )
        for doc, ids in zip(
            docs, reference_token_ids(definition, [doc["text"] for doc in docs])
        )
        for packed in [struct.pack(f"<{len(ids)}I", *ids)]
    ]
    assert [
        tuple(row.values())
        for row in collect_sorted(queries.bpe_round_trips(spark, sample_dir))
    ] == expected
