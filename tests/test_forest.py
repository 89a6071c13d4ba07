"""Tests for isolation forest sampling, training, scoring and score cutoffs."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from strayhit.forest import (
    Detection,
    Detector,
    Forest,
    ForestSettings,
    GroupedDetector,
    grouped,
    sampling,
)
from strayhit.forest.cutoffs import compute_score_cutoffs
from strayhit.forest.trees import PackedForest, average_path_length, build_tree_block
from strayhit.queries.detection import forest_fit, forest_scores, forest_subsamples
from strayhit.storage import checkpoint_with_metrics
from tests.support import brute_force
from tests.support.brute_force import FEATURES
from tests.support.compare import assert_same_rows, select_columns, collect_rows
from tests.support.forests import make_count_table

USUAL, UNUSUAL = (12, 2, 200), (3, 6, 500)


def random_counts(seed: int, n_vectors: int = 300) -> dict[tuple, int]:
    rng = random.Random(seed)
    statuses = [200, 301, 404, 500]
    return {
        (rng.randrange(24), rng.randrange(7), rng.choice(statuses)): rng.randrange(
            1, 50
        )
        for _ in range(n_vectors)
    }


def verdicts(spark, counts, **options):
    rows = Detection.of_counts(
        make_count_table(spark, counts), **options
    ).verdicts.frame.collect()
    return {row[:3]: (round(row.score, 6), row.anomaly) for row in rows}


def test_average_path_lengths():
    lengths = average_path_length(np.array([1, 2, 3, 100, 256]))
    assert lengths == pytest.approx([0, 1, 1.207392, 8.364671, 10.244771], abs=1e-6)


def test_single_outlier_is_isolated_and_flagged(spark):
    expected = {USUAL: (0.461005, 1), UNUSUAL: (0.920474, -1)}
    assert verdicts(spark, {USUAL: 99, UNUSUAL: 1}) == expected


def test_ties_at_cutoff_are_not_flagged(spark):
    assert {
        label for _, label in verdicts(spark, {USUAL: 98, UNUSUAL: 2}).values()
    } == {1}


@pytest.mark.parametrize("n", [1, 2, 10**12])
def test_identical_rows_score_exactly_one_half(spark, n):
    (row,) = Detection.of_counts(
        make_count_table(spark, {USUAL: n})
    ).verdicts.frame.collect()
    assert (row.score, row.anomaly) == (0.5, 1)


def test_each_tree_is_fitted_on_its_reported_subsample(spark, awkward_dir, history):
    entries_by_id = {entry["line_id"]: entry for entry in history}
    samples = brute_force.group_rows(
        collect_rows(forest_subsamples(spark, awkward_dir)), "tree_id"
    )
    trees = brute_force.group_rows(
        collect_rows(forest_fit(spark, awkward_dir)), "tree_id"
    )
    assert sorted(samples) == sorted(trees) == [(tree_id,) for tree_id in range(100)]

    def check_subtree(nodes, node_id, depth, rows):
        node = nodes.pop(node_id)
        assert (node["depth"], node["size"]) == (depth, len(rows)) and rows
        if depth == 8 or len(brute_force.group_rows(rows, *FEATURES)) == 1:
            assert (node["feature"], node["split"]) == (None, None)
            return
        feature, split = node["feature"], node["split"]
        check_subtree(
            nodes,
            2 * node_id,
            depth + 1,
            [row for row in rows if row[feature] <= split],
        )
        check_subtree(
            nodes,
            2 * node_id + 1,
            depth + 1,
            [row for row in rows if row[feature] > split],
        )

    for tree_id, sample in samples.items():
        assert len({row["line_id"] for row in sample}) == len(sample) == 256
        assert select_columns(sample, *FEATURES) == select_columns(
            [entries_by_id[row["line_id"]] for row in sample], *FEATURES
        )
        nodes = {node["node_id"]: node for node in trees[tree_id]}
        check_subtree(nodes, 1, 0, sample)
        assert not nodes


def test_subsamples_are_uniform_over_all_entries(spark, fleet_dir):
    entries = brute_force.read_entries(fleet_dir)
    sampled_rows = collect_rows(forest_subsamples(spark, fleet_dir))
    assert len({row["line_id"] for row in sampled_rows}) > 25_600 / 2
    for column in ("line_id", *FEATURES):
        population, sample = (
            np.sort([row[column] for row in rows]) for rows in (entries, sampled_rows)
        )
        ecdfs = [
            np.searchsorted(v, population, "right") / len(v)
            for v in (population, sample)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.015


def test_sample_rows_widens_search_until_sample_is_complete(spark, monkeypatch):
    df = spark.range(5_000).selectExpr("id", "id % 100 AS x")
    settings = ForestSettings(trees=5, sample_size=20)
    expected = collect_rows(sampling.sample_rows(df, "id", ["x"], settings))
    monkeypatch.setattr(sampling, "_SPARE_TICKETS", -0.9)
    assert len(expected) == 100
    assert_same_rows(sampling.sample_rows(df, "id", ["x"], settings), expected)


def test_scores_approximate_large_reference_forest(spark, fleet_dir):
    scored_rows = collect_rows(forest_scores(spark, fleet_dir))
    data = np.array([[row[name] for name in FEATURES] for row in scored_rows], float)
    vectors, inverse = np.unique(data, axis=0, return_inverse=True)
    rng = np.random.default_rng(0)
    path_lengths = np.zeros(len(vectors))
    n_trees = 1_000

    def accumulate_path_lengths(sample, indices, depth):
        splittable_columns = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(splittable_columns):
            path_lengths[indices] += depth + brute_force.average_path(len(sample))
            return
        column = rng.choice(splittable_columns)
        split = rng.uniform(sample[:, column].min(), sample[:, column].max())
        for compare in (np.less_equal, np.greater):
            child_sample = sample[compare(sample[:, column], split)]
            accumulate_path_lengths(
                child_sample,
                indices[compare(vectors[indices, column], split)],
                depth + 1,
            )

    for _ in range(n_trees):
        accumulate_path_lengths(
            rng.choice(data, 256, replace=False), np.arange(len(vectors)), 0
        )
    expected = 2 ** (-path_lengths / n_trees / brute_force.average_path(256))
    errors = np.abs(expected[inverse] - [row["score"] for row in scored_rows])
    assert errors.max() < 0.06 and errors.mean() < 0.02


def test_scores_are_invariant_to_standardization():
    rows = np.array(list(random_counts(1, 900))[:400], float)
    scaled_rows = (rows - rows.mean(axis=0)) / rows.std(axis=0)
    tree_ids = np.arange(400, dtype=np.int32) % 4
    raw_scores, scaled_scores = (
        PackedForest.of(build_tree_block(tree_ids, x, seed=7)).score(x)[1]
        for x in (rows, scaled_rows)
    )
    assert raw_scores.tolist() == scaled_scores.tolist()


def test_forest_depends_on_seed_but_not_on_order_partitioning_or_plan(spark, request):
    def fit_trees(counts_df, seed=42):
        return Forest.fit(
            checkpoint_with_metrics(counts_df), FEATURES, ForestSettings(seed=seed)
        ).trees

    counts_df = make_count_table(spark, random_counts(2))
    expected = fit_trees(counts_df.coalesce(1))
    assert fit_trees(counts_df, seed=43) != expected
    assert fit_trees(counts_df.repartition(7, "n")) == expected
    request.getfixturevalue("large_tables")
    assert fit_trees(counts_df) == expected


@pytest.mark.usefixtures("any_size")
def test_cutoffs_are_exact_quantiles_with_ties(spark):
    rng = random.Random(3)
    rows = [
        (group, x, rng.randrange(30) / 30, rng.randrange(1, 9))
        for group in [None, *range(25)]
        for x in range(rng.randrange(1, 40))
    ]
    rows += [(99, x, x / 101, 1) for x in range(101)]
    scores = checkpoint_with_metrics(
        spark.createDataFrame(rows, "g INT, x INT, score DOUBLE, n BIGINT")
    )
    expected = [
        {
            "g": group,
            "contamination": contamination,
            "cutoff": brute_force.cutoff(
                [score for g, _, score, n in rows if g == group for _ in range(n)],
                contamination,
            ),
        }
        for group in {row[0] for row in rows}
        for contamination in (0.01, 0.07, 0.5)
    ]
    cutoffs = collect_rows(
        compute_score_cutoffs(
            scores, ["x"], "explode(array(0.01D, 0.07D, 0.5D))", ["g"]
        )
    )
    assert_same_rows(cutoffs, expected)
    assert {"g": 99, "contamination": 0.07, "cutoff": 93 / 101} in cutoffs


def test_detector_save_and_load_preserves_labels(spark, tmp_path):
    counts_df = make_count_table(spark, random_counts(4))
    detection = Detection.of_counts(
        counts_df, contamination=0.1, settings=ForestSettings(30, 100)
    )
    detection.detector.save(spark, str(tmp_path))
    loaded = Detector.load(spark, str(tmp_path))
    assert (loaded.forest.features, loaded.forest.sample_size) == (FEATURES, 100)
    assert sorted(loaded.label(counts_df).collect()) == sorted(
        detection.verdicts.frame.collect()
    )


@pytest.mark.usefixtures("any_size")
def test_grouped_detector_matches_independently_fitted_detectors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(grouped, "VECTORS_PER_TASK", 50)
    counts_by_site = {
        "a": random_counts(5),
        "b": {USUAL: 3, UNUSUAL: 1},
        None: {USUAL: 1, UNUSUAL: 3},
    }
    site_dfs = [
        make_count_table(spark, counts).withColumn("site", lit(site).cast("string"))
        for site, counts in counts_by_site.items()
    ]
    counts_df = site_dfs[0].union(site_dfs[1]).union(site_dfs[2])
    labelled_dfs = (Detection.of_counts(site_df).label(site_df) for site_df in site_dfs)
    expected = Counter(
        row for labelled_df in labelled_dfs for row in labelled_df.collect()
    )

    detector, predictions = GroupedDetector.fit(
        checkpoint_with_metrics(counts_df), ["site"]
    )
    assert Counter(predictions.frame.collect()) == expected
    detector.save(str(tmp_path))
    assert (
        Counter(GroupedDetector.load(spark, str(tmp_path)).label(counts_df).collect())
        == expected
    )


@pytest.mark.parametrize("contamination", [0, -0.1, 0.51, float("nan")])
def test_rejects_invalid_contamination(spark, contamination):
    with pytest.raises(ValueError, match="contamination"):
        verdicts(spark, {USUAL: 1}, contamination=contamination)


@pytest.mark.parametrize(
    "options", [{"trees": 0}, {"sample_size": 10**6}, {"seed": -1}]
)
def test_rejects_out_of_range_forest_settings(options):
    with pytest.raises(ValueError):
        ForestSettings(**options)
