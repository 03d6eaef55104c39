"""Tests for reading multiline CSV across splits, checked against Python's csv reader. Test data is synthetic."""

import csv
import gzip
import io
import random

import pytest

from offerlake.session import settings
from offerlake.sources.salary_files import SALARY_MEANS
from tests.support import collect_tuples

HEADER = "Job Description,avg_salary"


def read_in_splits(spark, path, split_bytes):
    """Return the parsed rows and the number of tasks that produced records."""
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    with settings(
        spark,
        small_batch_conf | {"spark.sql.files.maxPartitionBytes": str(split_bytes)},
    ):
        records_df = SALARY_MEANS.read(spark, str(path))
    return collect_tuples(records_df), len(records_df.inputFiles())


def read_in_python(text):
    reader = csv.reader(io.StringIO(text, newline="\n"))
    rows = []
    line_number = 1
    for row in reader:
        rows += [(line_number, *row)] * bool(row)
        line_number = reader.line_num + 1
    return rows[1:]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parallel_read_of_single_file_matches_python_reader(spark, tmp_path, line_end):
    rng = random.Random(1)
    fragments = [
        '"',
        '""',
        ",",
        '","',
        "\n",
        "\n\n",
        "\r\n",
        "word ",
        "é🚀",
        "￿",
        '"\n"',
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1_500)
    ]
    # This field spans several splits, and each of its lines looks like a record.
    texts[700] = "looks like a record,95\n" * 600
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [HEADER.split(","), *zip(texts, range(1_500))]
    )
    (tmp_path / "means.csv").write_text(buffer.getvalue(), newline="")

    rows, num_tasks = read_in_splits(spark, tmp_path / "means.csv", 4_001)
    assert (
        rows == read_in_python(buffer.getvalue()) and [row[1] for row in rows] == texts
    )
    assert num_tasks > 10


def test_quote_in_unquoted_field_is_treated_as_literal(spark, tmp_path):
    text = HEADER + "\n" + 'a 27" screen,1\n\n"two\nlines",2\n' * 200 + "last,3"
    (tmp_path / "means.csv").write_text(text)
    assert read_in_splits(spark, tmp_path / "means.csv", 1_000)[0] == read_in_python(
        text
    )


def test_skips_each_header_and_continues_line_numbers_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f'{HEADER}\n"one\ntwo",1\n')
    (tmp_path / "b.csv").write_text(f"{HEADER}\n")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(f"\n{HEADER}\nthree,3".encode()))
    assert read_in_splits(spark, tmp_path, 16)[0] == [
        (2, "one\ntwo", "1"),
        (7, "three", "3"),
    ]
