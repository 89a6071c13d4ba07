"""Test that near-duplicate clusters match a brute-force all-pairs comparison."""

import math
import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from strayhit.llm import components, near_duplicates
from strayhit.llm.columns import WORD_PATTERN
from strayhit.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from strayhit.llm.queries import near_duplicate_groups
from strayhit.llm.weighted_minhash import WeightedMinHashSampler
from strayhit.storage import checkpoint_as_table
from tests.llm.corpus import CONFLICTING_COLUMNS, SCHEMA, make_documents, generate_text


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        component_by_node.update(
            dict.fromkeys(merged := component_by_node[a] | component_by_node[b], merged)
        )
    return {node: min(component) for node, component in component_by_node.items()}


def brute_force_clusters(texts, config=SimilarityConfig()):
    def count_shingles(text):
        words = re.findall(WORD_PATTERN, text.lower())
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    counts = {text: count_shingles(text) for text in texts.values()}
    doc_freq = Counter(
        shingle for shingle_counts in counts.values() for shingle in shingle_counts
    )
    min_doc_freq = config.rare_share * len(counts)
    idf = {
        s: 1 + math.log(len(counts) / max(n, min_doc_freq)) for s, n in doc_freq.items()
    }
    weights = {
        text: {
            s: (1 + math.log(tf)) * idf[s] ** config.idf_power
            for s, tf in shingle_counts.items()
        }
        for text, shingle_counts in counts.items()
    }

    def is_near_duplicate(pair):
        a, b = (weights[texts[doc_id]] for doc_id in pair)
        intersection = sum(
            min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
        )
        return (
            intersection / (sum(a.values()) + sum(b.values()) - intersection)
            >= config.threshold
        )

    return reference_connected_components(
        texts, filter(is_near_duplicate, combinations(texts, 2))
    )


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(1, (seed, i), letters=9)
    return " ".join(words)


def collect_cluster_ids(clusters_df):
    rows = clusters_df.collect()
    assert all(row.kept == (row.doc_id == row.cluster_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.cluster_id for row in rows}


@pytest.mark.parametrize("n_keys", [3, 1_500])
def test_minhash_collision_rate_approximates_weighted_jaccard(n_keys):
    rng = np.random.default_rng(1)
    sampler = WeightedMinHashSampler(2_000, seed=1)
    keys = rng.integers(2**64, size=n_keys, dtype=np.uint64)
    a, b = rng.uniform(0.2, 9, (2, n_keys))
    collision_rate = np.mean(
        sampler.sample(keys, a) == sampler.sample(keys[:0:-1], b[:0:-1])
    )
    b[0] = 0
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04
    )


def test_connected_components_of_chains_and_stars_across_edge_groups(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(components, "EDGES_PER_GROUP", 40)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    nodes = Random(3).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((999, node) for node in nodes[200:350]),
        (7, 7),
    ]
    Random(4).shuffle(edges)
    result = components.connected_components(
        spark.createDataFrame(edges), checkpoint_as_table
    )
    expected = reference_connected_components({*nodes, 7, 999}, edges)
    assert sorted(result.frame.collect()) == sorted(
        p for p in expected.items() if p[0] != p[1]
    )


@pytest.mark.usefixtures("any_size")
def test_clusters_match_brute_force_for_variants_chains_and_boilerplate(spark):
    texts = [
        apply_random_edits(generate_text(200, n // 40), n % 6, n) for n in range(80)
    ]
    texts.append(generate_text(300, "chain"))
    for step in range(12):
        texts.append(apply_random_edits(texts[-1], 4, step))
    texts += [
        f"{generate_text(60, 'footer')} {generate_text(n, n)}" for n in range(1, 30, 2)
    ]
    Random(0).shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert 5 < len(set(expected.values())) < 60
    assert (
        collect_cluster_ids(find_near_duplicates(make_documents(spark, texts)))
        == expected
    )


def test_large_cluster_needs_linear_number_of_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.n_rows)
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    texts = [f"{generate_text(150)} {i}" for i in range(1_000)] + [
        generate_text(150)
    ] * 500
    assert set(
        collect_cluster_ids(find_near_duplicates(make_documents(spark, texts))).values()
    ) == {0}
    assert sum(pair_counts) < 3_000


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(14).split()
    docs = make_documents(
        spark, [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    )
    assert collect_cluster_ids(
        find_near_duplicates(docs, SimilarityConfig(idf_power=0))
    ) == {0: 0, 1: 0, 2: 2}


@pytest.mark.parametrize("n_others", [1_000, 5_000])
def test_edits_are_not_weighted_above_other_rare_shingles(spark, n_others):
    # 100 shared shingles plus 25 new ones give a similarity of exactly 0.8; 26 fall below it.
    original = generate_text(104)
    texts = [
        original,
        *(f"{original} {generate_text(25, ('end', n))}" for n in range(8)),
    ]
    texts += [
        f"{original} {generate_text(26, 'end')}",
        *(generate_text(8, ("other", n)) for n in range(n_others)),
    ]
    expected = {doc_id: 0 if doc_id < 9 else doc_id for doc_id in range(len(texts))}
    assert (
        collect_cluster_ids(find_near_duplicates(make_documents(spark, texts)))
        == expected
    )


def test_shared_boilerplate_alone_does_not_cluster_documents(spark):
    docs = make_documents(
        spark,
        [f"{generate_text(104, 'footer')} {generate_text(12, n)}" for n in range(200)],
    )
    assert len(set(collect_cluster_ids(find_near_duplicates(docs)).values())) == 200
    assert set(
        collect_cluster_ids(
            find_near_duplicates(docs, SimilarityConfig(idf_power=0))
        ).values()
    ) == {0}


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rows = [
        (1, generate_text(30, 1)),
        (2, generate_text(30, 1)),
        (2, generate_text(30, 2)),
        (3, generate_text(30, 2).upper()),
    ]
    docs = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    assert collect_cluster_ids(find_near_duplicates(docs)) == {1: 1, 2: 1, 3: 1}


def test_duplicate_rows_do_not_skew_blocks(spark, fullest_blocks):
    rows = [(2, generate_text(99)), (3, generate_text(99))] * 200 + [
        (1, generate_text(100)),
        (4, generate_text(99, "other")),
    ]
    docs = spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    assert collect_cluster_ids(find_near_duplicates(docs)) == {1: 1, 2: 1, 3: 1, 4: 4}
    assert max(fullest_blocks) < 10


def test_deduplication_keeps_one_unchanged_row_per_edge_case_cluster(odd_docs, no_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == odd_docs.columns and all(
        list(row[4:]) == CONFLICTING_COLUMNS for row in rows
    )
    assert sorted(row.doc_id for row in rows) == [-5, 0, 3, 4, 5, 6, 7, 8, 9]
    assert drop_near_duplicates(no_docs).collect() == []


def test_query_matches_brute_force_on_full_corpus(spark, corpus_dir, corpus_texts):
    assert collect_cluster_ids(
        near_duplicate_groups(spark, corpus_dir)
    ) == brute_force_clusters(corpus_texts)
