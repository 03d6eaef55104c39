"""Tests for per-chunk models, their decision trees, and the merged ensemble."""

from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlake.jobs.training import merge_chunks, train_ensemble
from offerlake.models import chunks
from offerlake.models.ensemble import Ensemble, read_members
from offerlake.models.families import fit_model
from offerlake.models.saved import load_model, with_predictions
from offerlake.models.settings import (
    BOOSTED_TREES,
    ELASTIC_NET,
    TREE_FAMILIES,
    ModelSettings,
)
from offerlake.models.trees import TermCounts, fit_boosted, fit_forest
from offerlake.operators.labels import chunk_by_size, chunk_by_count
from offerlake.plans import inputs, training
from tests.support import assert_same_rows, make_df, collect_dicts, rmse, collect_tuples


@pytest.fixture(scope="module")
def chunked(spark, learnable_dir):
    pairs_df = inputs.mean_salary_pairs(spark, learnable_dir).select(
        "line_no", "description", "salary"
    )
    return chunk_by_count(pairs_df, 3)[0]


def make_term_counts(matrix):
    rows, columns = np.nonzero(matrix)
    return TermCounts(len(matrix), rows, columns * 7 + 1, matrix[rows, columns])


def exhaustive_tree_predictions(matrix, target, depth):
    """Return a regression tree's in-sample predictions, searching every split of every feature."""
    splits = [column > value for column in matrix.T for value in np.unique(column)[:-1]]
    if depth == 0 or not splits:
        return np.full(len(target), target.mean())
    best_split = min(
        splits,
        key=lambda split: target[split].var() * split.sum()
        + target[~split].var() * (~split).sum(),
    )
    predictions = np.empty(len(target))
    for mask in (best_split, ~best_split):
        predictions[mask] = exhaustive_tree_predictions(
            matrix[mask], target[mask], depth - 1
        )
    return predictions


@pytest.mark.parametrize("seed", range(5))
def test_boosted_trees_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.poisson(0.6, (80, 12))
    salary = rng.normal(1e5, 3e4, 80)
    expected = exhaustive_tree_predictions(matrix, salary, 3)
    assert fit_boosted(make_term_counts(matrix), salary, 1, 3, 0.1).predict(
        make_term_counts(matrix)
    ) == pytest.approx(expected)
    for _ in range(3):
        expected = expected + 0.1 * exhaustive_tree_predictions(
            matrix, 2 * (salary - expected), 3
        )
    assert fit_boosted(make_term_counts(matrix), salary, 4, 3, 0.1).predict(
        make_term_counts(matrix)
    ) == pytest.approx(expected)


def test_forest_generalises_to_unseen_rows():
    rng = np.random.default_rng(1)
    matrix = rng.poisson(0.5, (5_000, 30))
    salary = (
        60e3
        + 40e3 * (matrix[:, 3] > 0)
        + 15e3 * matrix[:, 20]
        + rng.normal(0, 3e3, len(matrix))
    )
    forest = fit_forest(make_term_counts(matrix[:500]), salary[:500], 20, 5, rng)
    assert (
        rmse(zip(salary[500:], forest.predict(make_term_counts(matrix[500:]))))
        < 0.45 * salary.std()
    )


@pytest.mark.parametrize(
    "counts", [[[0], [0]], [[1, 1], [1, 1]], [[1, 0], [0, 1]], [[1]]]
)
def test_constant_labels_produce_constant_predictions(counts):
    matrix = np.array(counts)
    forest = fit_forest(
        make_term_counts(matrix),
        np.full(len(matrix), 40_000.0),
        20,
        5,
        np.random.default_rng(1),
    )
    assert (
        forest.predict(make_term_counts(np.eye(3, dtype=int))).tolist()
        == [40_000.0] * 3
    )


def test_trains_one_model_per_50_row_chunk(spark, learnable_dir):
    rows = collect_tuples(training.train_chunk_models(spark, learnable_dir))
    labels = collect_tuples(
        inputs.mean_salary_pairs(spark, learnable_dir), "line_no", "salary"
    )
    full_chunk_labels = labels[: len(labels) // 50 * 50]
    assert [row[:3] for row in rows] == [
        (line_no, i // 50, salary)
        for i, (line_no, salary) in enumerate(full_chunk_labels)
    ]

    salaries = [
        [salary for _, salary in full_chunk_labels[start : start + 50]]
        for start in range(0, len(full_chunk_labels), 50)
    ]
    assert all(
        min(salaries[chunk]) <= prediction <= max(salaries[chunk])
        for _, chunk, _, prediction in rows
    )
    baseline_rmse = rmse(
        (salary, fmean(salaries[chunk])) for _, chunk, salary, _ in rows
    )
    assert rmse(row[2:] for row in rows) < 0.8 * baseline_rmse


def test_ensemble_prediction_is_mean_of_14_members(spark, data_dir):
    rows = sorted(
        collect_dicts(training.merge_chunk_models(spark, data_dir)),
        key=lambda row: row["line_no"],
    )
    assert [row["chunk"] for row in rows] == [
        14 * i // len(rows) for i in range(len(rows))
    ]
    assert all(
        row["prediction"] == pytest.approx(fmean(row["member_predictions"]))
        for row in rows
    )
    for chunk in range(14):
        salaries = [row["salary"] for row in rows if row["chunk"] == chunk]
        assert all(
            min(salaries) <= row["member_predictions"][chunk] <= max(salaries)
            for row in rows
        )
    if len(rows) >= 800:
        mean_salary = fmean(row["salary"] for row in rows)
        ensemble_rmse = rmse((row["salary"], row["prediction"]) for row in rows)
        assert ensemble_rmse < 0.9 * rmse((row["salary"], mean_salary) for row in rows)


def test_ensemble_offer_predictions_are_within_member_range(spark, learnable_dir):
    rows = collect_tuples(training.ensemble_offer_estimates(spark, learnable_dir))
    offers = collect_tuples(
        inputs.current(spark, learnable_dir), "feed", "record_id", "name", "description"
    )
    assert [row[:3] for row in rows] == [offer[:3] for offer in offers]

    predictions_by_level = {"senior": [], "junior": []}
    for (*_, prediction, member_min, member_max), (*_, description) in zip(
        rows, offers
    ):
        if description is None:
            assert prediction is member_min is member_max is None
            continue
        assert 40_000 <= member_min <= prediction <= member_max <= 400_000
        for level in predictions_by_level.keys() & set(description.lower().split()):
            predictions_by_level[level].append(prediction)
    assert fmean(predictions_by_level["senior"]) > 1.2 * fmean(
        predictions_by_level["junior"]
    )


def test_resumed_training_fits_only_missing_chunks(spark, chunked, tmp_path):
    resumed_dir = str(tmp_path / "resumed")
    uninterrupted_dir = str(tmp_path / "unbroken")
    assert chunks.train_small_chunks(chunked.filter("chunk = 1"), resumed_dir) == 1
    with pytest.raises(FileNotFoundError, match=r"chunks \[0, 2\]"):
        merge_chunks(spark, resumed_dir, str(tmp_path / "model"), range(3))
    assert [
        chunks.train_small_chunks(chunked, members_dir)
        for members_dir in (resumed_dir, resumed_dir, uninterrupted_dir)
    ] == [2, 0, 3]
    models = [
        collect_tuples(read_members(spark, members_dir).drop("planned"))
        for members_dir in (resumed_dir, uninterrupted_dir)
    ]
    assert models[0] == models[1]
    with pytest.raises(ValueError, match="other pairs or settings"):
        chunks.train_small_chunks(
            chunked.withColumn("salary", F.col("salary") + 1), resumed_dir
        )


def test_boosted_ensemble_averages_member_predictions_on_new_text(
    spark, chunked, tmp_path
):
    members_dir = str(tmp_path / "members")
    model_path = str(tmp_path / "model")
    chunks.train_small_chunks(chunked, members_dir, ModelSettings(BOOSTED_TREES))
    merge_chunks(spark, members_dir, model_path, [0, 2])

    texts_df = make_df(
        spark, "description string", [("senior data engineer",), ("",), (" ",), (None,)]
    )
    first_predictions, last_predictions = (
        dict(
            collect_tuples(
                with_predictions(
                    chunks.load_chunk_model(spark, members_dir, n), texts_df
                )
            )
        )
        for n in (0, 2)
    )
    expected = [
        (
            text,
            (
                text
                if text is None
                else (first_predictions[text] + last_predictions[text]) / 2
            ),
        )
        for text in first_predictions
    ]
    assert first_predictions != last_predictions
    assert_same_rows(
        collect_tuples(with_predictions(load_model(spark, model_path), texts_df)),
        expected,
    )


def test_merge_includes_all_saved_members_and_reports_missing_chunks(
    spark, chunked, tmp_path
):
    members_dir = str(tmp_path / "members")
    model_path = str(tmp_path / "model")
    pairs_df, chunk_count = chunk_by_size(chunked.drop("chunk"))
    chunks.train_small_chunks(pairs_df, members_dir)
    assert merge_chunks(spark, members_dir, model_path) == chunk_count > 14

    texts_df = make_df(spark, "description string", [("senior spark",), ("intern",)])
    single_pass_model = load_model(spark, model_path)
    multi_pass_model = Ensemble(
        read_members(spark, members_dir), members_dir, per_pass=5
    )
    predictions = collect_tuples(
        with_predictions(single_pass_model, texts_df, keep_features=True)
    )
    assert len(predictions[0][1]) == chunk_count and predictions == collect_tuples(
        with_predictions(multi_pass_model, texts_df, keep_features=True)
    )

    for missing_chunk in (3, chunk_count - 1):
        read_members(spark, members_dir).filter(
            F.col("chunk") != missing_chunk
        ).write.parquet(f"{tmp_path}/without-{missing_chunk}")
        with pytest.raises(FileNotFoundError, match=rf"chunks \[{missing_chunk}\]"):
            merge_chunks(spark, f"{tmp_path}/without-{missing_chunk}", model_path)


def test_train_small_chunks_rejects_oversized_chunk(chunked, tmp_path, monkeypatch):
    monkeypatch.setattr(chunks, "SMALL_CHUNK_PAIRS", 100)
    with pytest.raises(ValueError, match="too large for one task"):
        chunks.train_small_chunks(chunked, str(tmp_path))


@pytest.mark.parametrize("family", TREE_FAMILIES)
def test_large_chunk_model_matches_direct_fit(spark, chunked, tmp_path, family):
    settings = ModelSettings(family, trees=3)
    chunk_df = chunked.filter("chunk = 1")
    chunks.train_large_chunks(chunk_df, str(tmp_path / "members"), settings)
    saved_model = chunks.load_chunk_model(spark, str(tmp_path / "members"), 1)
    direct_model = fit_model(chunk_df, settings)
    assert_same_rows(
        *(
            collect_tuples(with_predictions(model, chunked), "line_no", "prediction")
            for model in (saved_model, direct_model)
        )
    )


def test_boosted_ensemble_uses_per_chunk_vocabulary_and_beats_baseline(
    spark, learnable_dir, tmp_path
):
    settings = ModelSettings(BOOSTED_TREES, stop_words=("the", "our"), trees=4)
    result = train_ensemble(
        spark, inputs.export_mean_csv(spark, learnable_dir), str(tmp_path), 3, settings
    )
    rows = sorted(collect_dicts(result.scored), key=lambda row: row["line_no"])
    train_rows = [row for i, row in enumerate(rows) if i % 5 != 4]
    assert all(row["chunk"] is None for row in rows[4::5])
    assert [row["chunk"] for row in train_rows] == [
        3 * i // len(train_rows) for i in range(len(train_rows))
    ]
    assert all(
        row["prediction"] == pytest.approx(fmean(row["member_predictions"]))
        for row in rows
    )
    assert result.rmse == pytest.approx(
        rmse((row["salary"], row["prediction"]) for row in rows[4::5])
    )
    assert result.rmse < 0.75 * result.baseline_rmse

    member = read_members(spark, f"{tmp_path}/members").filter("chunk = 2").first()
    chunk_line_numbers = {row["line_no"] for row in train_rows if row["chunk"] == 2}
    pairs = collect_tuples(
        inputs.mean_salary_pairs(spark, learnable_dir), "line_no", "description"
    )
    words = {
        word
        for line_no, text in pairs
        if line_no in chunk_line_numbers
        for word in text.lower().split()
    }
    assert set() < set(member.trees.terms) - {None} <= words - {"the", "our"}
    direct_model = fit_model(
        inputs.mean_salary_pairs(spark, learnable_dir).filter(
            F.col("line_no").isin(chunk_line_numbers)
        ),
        settings,
    )
    assert member.trees.asDict() == vars(direct_model.members[0])


def test_41_member_boosted_ensemble_fits_chunks_and_beats_baseline(spark, sample_dir):
    rows = sorted(
        collect_dicts(training.boosted_chunk_ensemble(spark, sample_dir)),
        key=lambda row: row["line_no"],
    )
    train_rows = [row for row in rows if row["chunk"] is not None]
    holdout_rows = rows[4::5]
    assert [row["chunk"] for row in train_rows] == [
        41 * i // len(train_rows) for i in range(len(train_rows))
    ]
    assert all(len(row["member_predictions"]) == 41 for row in rows)
    assert all(
        row["prediction"] == pytest.approx(fmean(row["member_predictions"]))
        for row in rows
    )

    chunk_means = [
        fmean(row["salary"] for row in train_rows if row["chunk"] == chunk)
        for chunk in range(41)
    ]
    member_train_rmse = rmse(
        (row["salary"], row["member_predictions"][row["chunk"]]) for row in train_rows
    )
    assert member_train_rmse <= 0.7 * rmse(
        (row["salary"], chunk_means[row["chunk"]]) for row in train_rows
    )
    mean_salary = fmean(row["salary"] for row in train_rows)
    holdout_rmse = rmse((row["salary"], row["prediction"]) for row in holdout_rows)
    assert holdout_rmse < rmse((row["salary"], mean_salary) for row in holdout_rows)


def test_non_tree_models_are_saved_per_chunk_and_merged(spark, tmp_path):
    rows = [
        (n, n // 4, "sql " * (n % 4), 50e3 + (n // 4 + 1) * 1e3 * (n % 4))
        for n in range(8)
    ]
    pairs_df = make_df(
        spark, "line_no bigint, chunk bigint, description string, salary double", rows
    )
    members_dir = str(tmp_path / "members")
    settings = ModelSettings(ELASTIC_NET)
    assert [
        chunks.train_large_chunks(pairs_df, members_dir, settings) for _ in range(2)
    ] == [2, 0]

    text_df = make_df(spark, "description string", [("sql " * 10,)])
    predictions = [
        with_predictions(
            chunks.load_chunk_model(spark, members_dir, n), text_df
        ).first()[1]
        for n in range(2)
    ]
    assert predictions == pytest.approx([60e3, 70e3], rel=1e-3)
    merge_chunks(spark, members_dir, str(tmp_path / "model"))
    assert with_predictions(
        load_model(spark, str(tmp_path / "model")), text_df
    ).first()[1] == pytest.approx(65e3, rel=1e-3)
