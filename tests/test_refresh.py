"""Tests that a retrained model is promoted, and stored predictions are updated, only if it performs better."""

import pytest
from pyspark.sql import functions as F

from offerlake.jobs import daily, refresh, training
from offerlake.models.saved import load_model, with_predictions
from offerlake.models.settings import DECISION_TREE, ModelSettings
from offerlake.plans import dataflow, inputs
from offerlake.sources.lake import COMBINED_OFFERS
from offerlake.sources.search import search_table
from tests.support import collect_dicts, collect_tuples


@pytest.mark.parametrize(("old_depth", "new_depth"), [(1, 5), (5, 1)])
def test_promotes_model_and_rescores_only_if_better(
    spark, lake, learnable_dir, tmp_path, old_depth, new_depth
):
    model_path = str(tmp_path / "model")
    table_path = str(tmp_path / "table")
    old_settings, new_settings = (
        ModelSettings(DECISION_TREE, depth=depth) for depth in (old_depth, new_depth)
    )
    training.train(
        inputs.mean_salary_pairs(spark, learnable_dir), model_path, old_settings
    )
    offers_df = inputs.offers(spark, learnable_dir)
    days = lake.replace(
        COMBINED_OFFERS, with_predictions(load_model(spark, model_path), offers_df)
    ).days
    daily.index_days(lake, days, table_path)
    paths_before = [
        lake.read(COMBINED_OFFERS).inputFiles(),
        search_table(spark, table_path).live_folders(),
    ]

    training_files = inputs.export_mean_csv(
        spark, learnable_dir
    ), inputs.export_band_csv(spark, learnable_dir)
    result = refresh.refresh_model(
        lake, *training_files, model_path, table_path, new_settings
    )
    serving_model = load_model(spark, model_path)
    assert result.promoted == (new_depth == 5) and serving_model.depth == 5

    combined_df = lake.read(COMBINED_OFFERS)
    table = search_table(spark, table_path)
    assert (
        paths_before == [combined_df.inputFiles(), table.live_folders()]
    ) != result.promoted
    assert combined_df.count() == offers_df.count() and len(
        table.live_folders()
    ) == len(table.segments())
    for df in (combined_df, table.read()):
        assert collect_tuples(df) == collect_tuples(
            with_predictions(serving_model, df), *df.columns
        )


def test_report_includes_old_new_and_stored_predictions(spark, learnable_dir):
    report_df = dataflow.refresh_salary_model(spark, learnable_dir)
    rows = collect_dicts(report_df)
    assert collect_tuples(report_df, "feed", "record_id") == collect_tuples(
        inputs.current(spark, learnable_dir), "feed", "record_id"
    )
    ((old_error, new_error, baseline_error, promoted),) = {
        tuple(row.values())[6:] for row in rows
    }
    assert (
        promoted == (new_error < old_error)
        and max(old_error, new_error) < 0.85 * baseline_error
    )
    assert all(
        row["prediction"] == row["new_prediction" if promoted else "old_prediction"]
        for row in rows
    )
    assert not report_df.filter(
        F.col("old_prediction") != F.col("new_prediction")
    ).isEmpty()
