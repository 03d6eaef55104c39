"""Tests for distributed tree training against exhaustive search and a reference traversal, using synthetic data."""

import re
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from offerlake.models import chunks, growing
from offerlake.models.families import fit_model
from offerlake.models.growing import train_chunk_trees
from offerlake.models.saved import explain_predictions, load_model, with_predictions
from offerlake.models.settings import (
    BOOSTED_TREES,
    DECISION_TREE,
    FOREST,
    ModelSettings,
    build_hashing_stages,
)
from offerlake.models.term_trees import TermTrees, Trees
from offerlake.plans import dataflow, inputs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)
from tests.test_chunks import exhaustive_tree_predictions

PAIRS_SCHEMA = "line_no bigint, chunk bigint, description string, salary double"


def generate_training_pairs(spark, size, chunk_count):
    rng = np.random.default_rng(size)
    features = rng.poisson(0.7, (size, 12))
    salary = rng.normal(1e5, 2e4, size) + 2e4 * features[:, 3]
    texts = [
        "".join(f"w{term} " * count for term, count in enumerate(row)) + "."
        for row in features
    ]
    return (
        features,
        salary,
        make_df(
            spark,
            PAIRS_SCHEMA,
            [(n, n % chunk_count, texts[n], salary[n]) for n in range(size)],
        ),
    )


def reference_explanation(trees, text):
    """Return the prediction, per-word contributions, and total contribution of absent terms."""
    word_to_term = {
        w: str(brute_force.bucket(w) % trees.buckets) if trees.buckets else w
        for w in brute_force.tokens(text)
    }
    counts = Counter(map(word_to_term.get, brute_force.tokens(text)))
    contributions = Counter()
    prediction = 0
    for node in trees.roots:
        while (term := trees.terms[node]) is not None:
            child = trees.children[node] + (counts[term] >= trees.counts[node])
            contributions[term] += (
                trees.values[child] - trees.values[node]
            ) / trees.divisor
            node = child
        prediction += trees.values[node] / trees.divisor
    words_per_term = Counter(word_to_term.values())
    effects = {
        word: contributions[term] / words_per_term[term]
        for word, term in sorted(word_to_term.items())
        if term in contributions
    }
    return (
        prediction,
        effects,
        sum(
            contribution
            for term, contribution in contributions.items()
            if not counts[term]
        ),
    )


def assert_explained(row, trees, text):
    prediction, effects, absent_effect = reference_explanation(trees, text)
    assert row["words"] == list(effects) and row["effects"] == pytest.approx(
        list(effects.values()), abs=1e-6
    )
    assert (row["prediction"], row["absent_effect"]) == pytest.approx(
        (prediction, absent_effect), abs=1e-6
    )
    assert row["baseline"] + sum(row["effects"]) + row[
        "absent_effect"
    ] == pytest.approx(prediction)


def count_spark_jobs(spark, job_group, action):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_per_chunk_boosted_trees_match_exhaustive_search(spark):
    features, salary, pairs_df = generate_training_pairs(spark, 240, 3)
    trees_by_chunk = train_chunk_trees(
        pairs_df, ModelSettings(BOOSTED_TREES, trees=3, depth=3)
    )
    scored_df = TermTrees(list(trees_by_chunk.values())).with_member_estimates(
        pairs_df, "each"
    )
    predictions = np.array(
        [
            preds[chunk]
            for _, chunk, preds in collect_tuples(scored_df, "line_no", "chunk", "each")
        ]
    )
    for chunk_slice in (slice(chunk, None, 3) for chunk in range(3)):
        expected = exhaustive_tree_predictions(
            features[chunk_slice], salary[chunk_slice], 3
        )
        for _ in range(2):
            expected = expected + 0.1 * exhaustive_tree_predictions(
                features[chunk_slice], 2 * (salary[chunk_slice] - expected), 3
            )
        assert predictions[chunk_slice] == pytest.approx(expected)


def test_splitting_on_hashed_counts_matches_splitting_on_tfidf(spark, monkeypatch):
    # Add a term that would be the best salary predictor, but appears in every document and so has zero IDF.
    with_common_term = F.concat(
        F.repeat(F.lit("all "), (F.col("salary") / 9_000).cast("int")), "description"
    )
    pairs_df = generate_training_pairs(spark, 120, 1)[2].withColumn(
        "description", with_common_term
    )
    monkeypatch.setattr(growing, "_TERMS_PER_OFFER", 1)
    monkeypatch.setattr(growing, "_DRAWS", [1])
    tfidf_stages = [
        *build_hashing_stages(256),
        IDF(inputCol="hashed_counts", outputCol="features"),
    ]
    mllib_model = Pipeline(
        stages=[*tfidf_stages, DecisionTreeRegressor(labelCol="salary", maxDepth=3)]
    ).fit(pairs_df)
    custom_model = fit_model(
        pairs_df, ModelSettings(FOREST, trees=1, depth=3, buckets=256)
    )
    assert_same_rows(
        *(
            collect_tuples(with_predictions(model, pairs_df), "line_no", "prediction")
            for model in (custom_model, mllib_model)
        )
    )


def test_finds_predictive_term_among_over_200k_terms(spark):
    unique_words = F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.lit(55)), lambda n: F.concat_ws("-", "id", n)
        ),
        " ",
    )
    is_rare = F.col("id") % 1_000 == 7
    description = F.concat(unique_words, F.when(is_rare, " quant").otherwise(""))
    salary = F.when(is_rare, 4e5)
    pairs_df = (
        spark.range(4_000)
        .select("id", description, salary.otherwise(8e4))
        .toDF("line_no", "description", "salary")
    )
    (tree,) = fit_model(pairs_df, ModelSettings(DECISION_TREE)).members
    assert (tree.terms, tree.values[1:]) == (["quant", None, None], [8e4, 4e5])


def test_vocabulary_uses_most_frequent_terms_per_chunk(spark):
    samples = [
        ("a a a rare", 9.0),
        ("a", 1.0),
        ("a a a", 1.0),
        ("b b a", 9.0),
        ("b", 1.0),
        ("b b", 1.0),
    ]
    pairs_df = make_df(
        spark, PAIRS_SCHEMA, [(n, n // 3, *pair) for n, pair in enumerate(samples)]
    )
    trees_by_chunk = train_chunk_trees(
        pairs_df, ModelSettings(DECISION_TREE, stop_words=(), vocabulary_size=1)
    )
    assert [(tree.terms, tree.counts[0]) for tree in trees_by_chunk.values()] == [
        (["a", None, None], 2),
        (["b", None, None], 2),
    ]


def test_ensemble_trains_with_bounded_job_count_and_tokenizes_once(spark, tmp_path):
    def train(chunk_count):
        pairs_df = generate_training_pairs(spark, 200, chunk_count)[2]
        chunks.train_large_chunks(
            pairs_df, f"{tmp_path}/{chunk_count}", ModelSettings(trees=3, depth=2)
        )

    small_ensemble_jobs, large_ensemble_jobs = (
        count_spark_jobs(spark, f"{tmp_path}-{count}", lambda: train(count))
        for count in (2, 40)
    )
    assert large_ensemble_jobs <= small_ensemble_jobs + 1

    ensemble = chunks.load_ensemble(spark, f"{tmp_path}/40")
    texts = [("w3 w3 w1",), ("",)]
    input_df = make_df(spark, "description string", texts).repartition(1)
    scored_df = with_predictions(ensemble, input_df, keep_features=True).select(
        "description", "member_predictions"
    )
    assert (
        len(
            re.findall(r"UDF\((?:coalesce\()?description", get_physical_plan(scored_df))
        )
        == 1
    )
    for text, predictions in collect_tuples(scored_df):
        assert predictions == pytest.approx(
            [
                reference_explanation(member, text)[0]
                for member in ensemble.as_trees().members
            ]
        )


def test_truncated_deep_forest_matches_shallow_forest(spark):
    pairs_df = generate_training_pairs(spark, 100, 1)[2]
    shallow, deep = (
        fit_model(pairs_df, ModelSettings(trees=4, depth=depth)) for depth in (2, 3)
    )
    truncated = TermTrees([deep.members[0].cut_to(2)])
    assert collect_tuples(with_predictions(truncated, pairs_df)) == collect_tuples(
        with_predictions(shallow, pairs_df)
    )
    assert (truncated.depth, deep.depth) == (2, 3)


def test_words_in_same_hash_bucket_share_contribution(spark):
    stump = Trees(
        [0],
        [1, 1, 2],
        ["0", None, None],
        [2, 0, 0],
        [10.0, 4.0, 40.0],
        [1.0, 0.0, 0.0],
        1,
        1,
        None,
    )
    leaf = Trees([0], [0], [None], [0], [7.0], [0.0], None, 1, None)
    texts = ["b A b c", "a", " ", "", "0"]
    df = make_df(spark, "n int, description string", [*enumerate(texts), (9, None)])
    for trees in (stump, leaf):
        explanations = sorted(
            collect_dicts(explain_predictions(TermTrees([trees]), df, ["n"])),
            key=lambda row: row["n"],
        )
        for row, text in zip(explanations, texts, strict=True):
            assert_explained(row, trees, text)
    assert reference_explanation(stump, texts[0]) == (
        40.0,
        {"a": 10.0, "b": 10.0, "c": 10.0},
        0,
    )


def test_current_offer_explanations_match_reference_traversal(
    spark, learnable_dir, model_path, monkeypatch
):
    monkeypatch.setattr(inputs, "offer_model", lambda spark, data_dir: model_path)
    (forest,) = load_model(spark, model_path).members
    offers = collect_tuples(
        inputs.current(spark, learnable_dir)
        .select("feed", "record_id", "description")
        .dropna()
    )
    explanations_df = dataflow.explain_offer_estimates(spark, learnable_dir)
    assert (
        explanations_df.columns
        == "feed record_id _id prediction baseline words effects absent_effect".split()
    )
    rows = sorted(
        collect_dicts(explanations_df), key=lambda row: (row["feed"], row["record_id"])
    )
    for row, (feed, record_id, text) in zip(rows, offers, strict=True):
        assert (row["feed"], row["record_id"]) == (feed, record_id)
        assert_explained(row, forest, text)
    mean_salary = (
        inputs.mean_salary_pairs(spark, learnable_dir).agg(F.avg("salary")).first()[0]
    )
    assert rows[0]["baseline"] == pytest.approx(mean_salary, rel=0.05)
    assert (
        fmean(
            row["effects"][row["words"].index("junior")]
            for row in rows
            if "junior" in row["words"]
        )
        < 0
    )
