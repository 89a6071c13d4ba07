"""Shared fixtures for the corpus tests."""

import os

import pyarrow.parquet as pq
import pytest

from strayhit.llm import blocks
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus_dir():
    """Data directory with a small, realistic corpus."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    """Corpus texts keyed by `doc_id`."""
    table = pq.read_table(os.path.join(corpus_dir, "documents.parquet"))
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture
def odd_docs(spark):
    """Edge cases: null, empty, long and duplicate texts, duplicate rows and conflicting columns."""
    return with_conflicting_columns(spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA))


@pytest.fixture
def no_docs(spark):
    """An empty documents DataFrame."""
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def fullest_blocks(monkeypatch):
    """Reduce the block size and record the largest block's row count per `Blocks.deal` call."""
    max_block_sizes = []
    original_deal = blocks.Blocks.deal

    def deal_spy(*args):
        result = original_deal(*args)
        max_block_sizes.append(
            max(n for _, n in result.rows.groupBy("block").count().collect())
        )
        return result

    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(blocks.Blocks, "deal", deal_spy)
    return max_block_sizes
