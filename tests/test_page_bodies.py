"""Tests for Python memory usage when parsing page bodies, using synthetic pages."""

import json
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from offerlake.functions import page_bodies
from offerlake.sources.pages import materialize_validated_responses
from tests.support import collect_tuples

OFFER = json.dumps({"text": "\N{ROCKET}" + "x" * 10_000}, ensure_ascii=False)
BODY = f'{{"results": [{OFFER}]}}'


def test_splitting_large_batch_has_bounded_peak_memory():
    bodies = pa.array([BODY] * 3_000 + [None])
    row_count = 0
    tracemalloc.start()
    for batch in page_bodies.split_batches(iter([bodies])):
        row_count += len(batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert row_count == len(bodies) and peak_bytes < bodies.nbytes / 2
    assert batch.to_pylist()[-2:] == [
        {"results": [OFFER], "problem": None},
        {"results": None, "problem": None},
    ]


def test_arrow_batches_sent_to_python_have_bounded_size(spark):
    @F.arrow_udf("bigint")
    def get_batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.array([bodies.nbytes] * len(bodies))

    body = F.concat(F.lit(BODY), F.repeat(F.lit(" "), (F.col("id") % 2).cast("int")))
    responses_df = spark.range(1_000, numPartitions=1).withColumns(
        {"status": F.lit(200), "body": body}
    )
    validated_df = materialize_validated_responses(
        responses_df.withColumn("batch", get_batch_bytes("body"))
    ).rows
    ((valid_count, max_batch_bytes),) = collect_tuples(
        validated_df.agg(F.count("results"), F.max("batch"))
    )
    assert valid_count == 1_000 and max_batch_bytes < 2 * page_bodies.BATCH_BYTES
