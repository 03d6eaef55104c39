"""Tests for the Spark session helpers."""

import threading

from offerlake.session import run_concurrently


def test_concurrent_jobs_inherit_local_properties_but_do_not_share_them(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(4)

    def set_and_read_properties(job_index):
        sc.setLocalProperty("own", str(job_index))
        barrier.wait(timeout=30)
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    assert run_concurrently(spark, set_and_read_properties, range(4)) == [
        ("yes", str(job_index)) for job_index in range(4)
    ]
    assert sc.getLocalProperty("own") is None
