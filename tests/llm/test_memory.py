"""Test that idle Python workers release the memory allocated by their previous task."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from strayhit.llm.batches import map_texts
from strayhit.llm.blocks import Blocks, KeyHashes
from strayhit.llm.words import Words
from tests.llm.corpus import make_documents

REPORT_SCHEMA = "pid LONG, statm STRING"
N_PARTS, PART_BYTES = 1_000, 64_000


@pytest.fixture
def use_memory():
    """Return a task that allocates NumPy and Arrow arrays, then reports its PID and memory usage."""

    def allocate_and_report(*_):
        arrays = [np.ones(PART_BYTES // 8) for _ in range(N_PARTS)]
        arrays += [pa.repeat(1.0, PART_BYTES // 8) for _ in range(N_PARTS)]
        return pa.table(
            {"pid": [os.getpid()], "statm": [Path("/proc/self/statm").read_text()]}
        )

    return allocate_and_report


def released_memory_fraction(report_df):
    ((pid, busy_statm),) = report_df.collect()
    idle_statm = Path(f"/proc/{pid}/statm").read_text()
    released_pages = int(busy_statm.split()[1]) - int(idle_statm.split()[1])
    return released_pages * os.sysconf("SC_PAGE_SIZE") / (2 * N_PARTS * PART_BYTES)


def test_map_texts_releases_memory(spark, use_memory):
    def compute(texts):
        return use_memory(texts).to_batches()[0].columns

    report_df = map_texts(
        make_documents(spark, ["text"]), [col("text")], compute, REPORT_SCHEMA, []
    )
    assert released_memory_fraction(report_df) > 0.8


@pytest.mark.parametrize("n_counts", [0, 1])
def test_blocks_apply_releases_memory(spark, use_memory, n_counts):
    doc_blocks = Blocks.deal(make_documents(spark, ["text"]), 1, 4)
    counts = doc_blocks.count(lambda texts: KeyHashes(*[Words.of(texts).hashes] * 2), 5)
    assert (
        released_memory_fraction(
            doc_blocks.apply(use_memory, REPORT_SCHEMA, [counts] * n_counts)
        )
        > 0.8
    )
