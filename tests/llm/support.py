"""Synthetic corpora and helpers for converting them to and from DataFrames."""

import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ka to ri mé su an le vo ni de ßa qui or 漢 en pa".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "ÉTÉ İstanbul ΟΔΟΣ 😀 no break space a\x00b\x1fc",
    "  spaces   at both ends  \n\nand lines \r\n",
    "x" * 3000,
    "ab " * 500,
]


def generate_text(seed, num_words):
    """Generate lines of synthetic words with a highly skewed frequency distribution."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3, 4])))
        + rng.choice([" "] * 12 + [". ", ".\n"])
        for _ in range(num_words)
    ).strip()


def corpus(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def collect_by_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def collect_sorted(df):
    return sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])


def read_table_rows(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
