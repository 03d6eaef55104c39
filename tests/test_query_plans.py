"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from offerlake.feeds import FLAT
from offerlake.models.saved import load_model, with_predictions
from offerlake.plans import analytics, features, inputs, validation
from offerlake.reports.usage import top_rated
from offerlake.scratch import scratch_path
from offerlake.session import ensure_parallelism
from offerlake.sources.pages import LoggedPages
from offerlake.sources.tables import read_table
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)


def get_scanned_columns(df):
    return set(
        re.findall(
            r"[<,](\w+):",
            " ".join(re.findall(r"ReadSchema: (\S+)", get_physical_plan(df))),
        )
    )


def test_formatting_and_scoring_avoid_shuffles_and_python_udfs(
    spark, sample_dir, model_path
):
    plan = get_physical_plan(
        with_predictions(
            load_model(spark, model_path), inputs.offers(spark, sample_dir)
        )
    )
    assert not re.search("Exchange|Python", plan)


def test_deduplication_applies_partial_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(inputs.current(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan
    )


def test_top_rated_pushes_down_filter_and_applies_partial_group_limit(
    spark, sample_dir
):
    plan = get_physical_plan(top_rated(read_table(spark, sample_dir, "offer_ratings")))
    assert "GreaterThan(num_votes,50000)" in plan and re.search(
        r"WindowGroupLimit[^\n]*10, Partial", plan
    )


def test_page_log_date_filter_is_pushed_down(spark, sample_dir):
    responses_df = LoggedPages(read_table(spark, sample_dir, "feed_pages")).answers(
        [FLAT], [date(2024, 4, 16)]
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(fetched_at,",
        get_physical_plan(responses_df),
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.newest_offers,
        analytics.market_dashboard_totals,
        analytics.feed_overlap,
        analytics.offer_id_collisions,
        analytics.offer_listing_spells,
        analytics.query_offers_with_sql,
    ],
)
def test_reports_prune_unused_text_columns(spark, sample_dir, query):
    scanned_columns = get_scanned_columns(query(spark, sample_dir))
    assert "fetch_day" in scanned_columns or "location" in scanned_columns
    assert not scanned_columns & {"text", "contents", "tags", "keywords"}


@pytest.mark.parametrize(
    "query",
    [
        validation.prediction_histogram,
        validation.salary_density_curves,
        validation.calibration_by_decile,
        features.tfidf_term_weights,
        features.assign_training_chunks,
    ],
)
def test_totals_and_ranks_avoid_cross_joins_and_global_windows(
    spark, sample_dir, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition",
        get_physical_plan(query(spark, sample_dir)),
    )


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df, "id") is df


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "x")
