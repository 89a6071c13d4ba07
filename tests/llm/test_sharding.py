"""Test that shards are balanced, slots are contiguous, and few links cross shards."""

import zlib
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from strayhit.llm.queries import balanced_shards
from strayhit.llm.sharding import assign_shards, link_equal_values, write_shards
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id LONG, size LONG, family LONG"


def assert_valid_shards(rows, n_shards, tolerance):
    """Assert that shards are balanced and slots contiguous; return a doc ID to shard mapping."""
    mean_shard_size = sum(max(row.size or 1, 1) for row in rows) / n_shards
    assert {row.shard for row in rows} <= set(range(n_shards))
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(max(row.size or 1, 1) for row in shard_rows) - mean_shard_size)
            <= tolerance
        )
    return {row.doc_id: row.shard for row in rows}


def test_colocates_communities_when_every_document_is_linked(spark):
    rng = Random(1)
    docs = spark.createDataFrame(
        [(i, rng.randint(1, 50), 0) for i in range(1_200)], SCHEMA
    )
    links = [
        (i, i % 100 + 100 * rng.randrange(12)) for i in range(1_200) for _ in range(4)
    ]
    links += [(rng.randrange(1_200), rng.randrange(1_200)) for _ in range(100)]
    sharded_df = assign_shards(
        docs, spark.createDataFrame(links), n_shards=4, max_steps=6
    )
    shard_by_id = assert_valid_shards(sharded_df.collect(), 4, tolerance=50)
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in links) < 0.15 * len(links)


@pytest.mark.usefixtures("any_size")
def test_splits_oversized_group_and_colocates_small_groups(spark):
    group_ids = [0] * 400 + [1 + i // 3 for i in range(90)] + list(range(100, 810))
    docs = spark.createDataFrame(
        [(i, 10, group_id) for i, group_id in enumerate(group_ids)], SCHEMA
    )
    sharded_df = assign_shards(
        docs, link_equal_values(docs, "family"), n_shards=8, max_steps=4
    )
    shard_by_id = assert_valid_shards(sharded_df.collect(), 8, tolerance=10)
    assert max(Counter(shard_by_id[i] for i in range(400)).values()) > 120
    assert (
        sum(
            shard_by_id[i] == shard_by_id[i + 1] == shard_by_id[i + 2]
            for i in range(400, 490, 3)
        )
        >= 27
    )


def test_handles_edge_case_rows_and_links(spark):
    rows = [(1, 5, 0)] * 2 + [
        (None, 5, 0),
        (None, None, None),
        (2, 0, 0),
        (3, -4, 0),
        (4, 9, 0),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    links = spark.createDataFrame(
        [(2, 3), (3, 2), (2, 2), (None, 4), (4, 77)], "a LONG, b LONG"
    )
    sharded_rows = assign_shards(docs, links, n_shards=2).collect()
    shard_by_id = assert_valid_shards(sharded_rows, 2, tolerance=9)
    assert (
        Counter(row[:3] for row in sharded_rows) == Counter(rows)
        and shard_by_id[2] == shard_by_id[3]
    )
    assert {(row["before"], row["a.b"]) for row in sharded_rows} == {("before", "a.b")}
    assert assign_shards(docs.limit(0), links.limit(0)).collect() == []


def test_shard_files_are_written_in_slot_order(spark, tmp_path, large_tables):
    rows = [
        (f"text {slot}", shard, slot)
        for shard, n in enumerate([300, 40])
        for slot in range(n)
    ]
    sharded_df = spark.createDataFrame(
        Random(1).sample(rows, len(rows)), ["text", "shard", "slot"]
    )
    write_shards(
        with_conflicting_columns(sharded_df), str(tmp_path / "shards"), rows_per_file=30
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    texts_per_file = [pq.ParquetFile(path).read()["text"].to_pylist() for path in files]
    assert [text for texts in texts_per_file for text in texts] == [
        row[0] for row in rows
    ]
    assert max(map(len, texts_per_file)) == 30
    assert (
        len(
            {path.name.split("-")[1] for path in files if path.parent.name == "shard=0"}
        )
        > 1
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(tmp_path / "shards"))
    write_shards(sharded_df.limit(0), str(tmp_path / "empty"))
    assert not list(tmp_path.glob("empty/shard=*"))


def test_query_colocates_identical_texts(spark, corpus_dir, corpus_texts):
    rows = balanced_shards(spark, corpus_dir).collect()
    encoded = {doc_id: text.encode() for doc_id, text in corpus_texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes")
        for doc_id, data in encoded.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    shard_by_id = assert_valid_shards(rows, 16, tolerance=max(row.size for row in rows))
    n_distinct_texts = len(set(encoded.values()))
    assert (
        len({(data, shard_by_id[doc_id]) for doc_id, data in encoded.items()})
        == n_distinct_texts
        < len(rows)
    )
