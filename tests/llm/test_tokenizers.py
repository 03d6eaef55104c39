"""Tests for token counts and piece IDs against the reference tokenizer libraries."""

import random
import struct
import time

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from offerlake.llm import pieces, queries
from offerlake.llm.texts import to_text_block
from offerlake.llm.token_counts import count_tokens, safe_split_mask
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_sorted,
    generate_text,
    read_table_rows,
    get_tokenizer_path,
)

FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "a",
    "the",
    "ing",
    "É",
    "é",
    "'s",
    "12",
    "=",
    "漢",
    "😀",
    " ",
    "　",
    "▁",
    "\0",
]
FRAGMENTS += ["。", "。\n", "の", "！", "」"]


def make_edge_case_texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)
    ]
    return [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b<|startoftext|> <s>",
        " " * 70,
        generate_text(1, 40_000),
        *random_texts,
    ]


def read_sample_texts(data_dir):
    return [
        row["text"]
        for row in sorted(
            read_table_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]


def reference_token_ids(path, texts):
    texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    return [
        encoding.ids
        for encoding in tokenizers.Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_segmented_token_counts_match_full_text_counts(spark, name):
    texts = make_edge_case_texts()
    path = get_tokenizer_path(name)
    rows = collect_sorted(count_tokens(corpus(spark, texts), tokenizer_path=path))
    assert [row["n_tokens"] for row in rows] == list(
        map(len, reference_token_ids(path, texts))
    )


def test_cjk_text_splits_at_line_breaks():
    block = to_text_block(pa.array(["漢字。\nかな\n本当！\n空\u3000\n終"]))
    segments, _ = block.segments(safe_split_mask(block, b" \n"))
    assert [segment.decode() for segment in segments.to_pylist()] == [
        "漢字。",
        "\nかな",
        "\n本当！",
        "\n空\u3000\n終",
    ]


def test_document_token_counts_match_reference(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    counts = map(
        len, reference_token_ids(get_tokenizer_path("word_bpe_49k.json"), texts)
    )
    expected = [
        (len(text.encode()), count, count > 2048) for text, count in zip(texts, counts)
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted(queries.document_token_counts(spark, sample_dir))
    ] == expected


def test_piece_encodings_match_reference_and_round_trip(spark, sample_dir):
    rows = collect_sorted(queries.piece_encodings(spark, sample_dir))
    expected = reference_token_ids(
        get_tokenizer_path(pieces.MODEL_FILE), read_sample_texts(sample_dir)
    )
    assert [row["piece_ids"] for row in rows] == expected
    assert all(row["round_trips"] for row in rows)


def test_encodes_and_decodes_edge_case_texts(spark):
    texts = make_edge_case_texts()
    rows = collect_sorted(
        pieces.decode(pieces.encode(corpus(spark, texts), verify=True))
    )
    assert [row["piece_ids"] for row in rows] == reference_token_ids(
        get_tokenizer_path(pieces.MODEL_FILE), texts
    )
    assert [row["decoded"] for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert [row["round_trips"] for row in rows] == [
        "▁" not in (text or "") for text in texts
    ]


def test_long_unsplittable_texts_encode_correctly_within_time_limit(spark):
    letters = "".join(random.Random(0).choices("etaons", k=40_000))
    texts = ["=" * 200_000, " " * 40_001, "-=" * 20_000, letters]
    start_time = time.monotonic()
    rows = collect_sorted(pieces.encode(corpus(spark, texts)))
    assert time.monotonic() - start_time < 60
    assert [row["piece_ids"] for row in rows] == reference_token_ids(
        get_tokenizer_path(pieces.MODEL_FILE), texts
    )


def test_decode_handles_empty_input_and_column_name_collisions(spark):
    schema = "piece_ids array<int>, ids string, text string, decoded string"
    assert pieces.decode(spark.createDataFrame([], schema)).collect() == []
    (row,) = pieces.decode(
        spark.createDataFrame([([264], "own", "own", "old")], schema)
    ).collect()
    assert tuple(row) == ([264], "own", "own", "a")


def test_decode_handles_null_special_and_invalid_ids(spark):
    id_lists = [None, [], [1, 264, 2], [264, None], [264, 99_999], [3 + 0xFF]]
    rows = collect_sorted(
        pieces.decode(
            spark.createDataFrame(
                list(enumerate(id_lists)), "doc_id long, piece_ids array<int>"
            )
        )
    )
    assert [row["decoded"] for row in rows] == ["", "", "a", "a ⁇ ", "a ⁇ ", "�"]


@pytest.mark.parametrize("model_type", [1, 2])
def test_synthetic_model_without_byte_fallback_matches_reference(
    spark, tmp_path, model_type
):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(model_type)
    tokens = {"▁", "a", "b", "é"} | {
        "".join(rng.choices("▁abé", k=rng.randint(2, 4))) for _ in range(70)
    }
    # Multiples of 0.25 produce many tied scores and sum without floating-point error.
    vocabulary = b"".join(
        encode_piece(token, -rng.randint(8, 20) / 4) for token in sorted(tokens)
    )
    path = tmp_path / "made-up.model"
    path.write_bytes(
        encode_piece("<unk>", 0, 2)
        + vocabulary
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, b"")
    )

    texts = ["".join(rng.choices("aabbé ?", k=rng.randrange(40))) for _ in range(500)]
    texts += ["".join(rng.choices("abé", k=size)) for size in [30] * 2000 + [30_000]]
    rows = collect_sorted(pieces.encode(corpus(spark, texts), model_path=str(path)))
    assert [row["piece_ids"] for row in rows] == reference_token_ids(str(path), texts)
