"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`. Its output is written as Parquet and read by the next
stage, so a failure never reruns a completed stage. All but the last return the columns of `docs`.

Every stage can also run standalone. All stages process texts of any length without truncation and
return an empty DataFrame for empty input. All but the last pass extra columns through, regardless
of their names and including null values.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from strayhit.filesystem import is_write_committed, list_directory
from strayhit.llm import near_duplicates, packing, pii, quality, substrings
from strayhit.llm.columns import rewrite_text
from strayhit.llm.queries import PACKING_TOKENIZER_FILE, read_documents
from strayhit.llm.tokens import resolve_tokenizer_path
from strayhit.storage import new_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null and empty texts.

    Thresholds are inclusive, duplicate rows get the same result, and a null id, language or
    source is treated like any other value.
    """
    return quality.drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Identical rows are deduplicated, and rows with a null id
    are dropped.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages and drop documents that lose all their words as a result.

    Every occurrence is removed, so duplicate rows all lose the passage. Null and empty texts are
    kept.
    """

    def remove_passages(texts_df: DataFrame) -> DataFrame:
        return substrings.remove_repeated_passages(texts_df).where(
            "n_removed < greatest(n_words, 1)"
        )

    return _apply_text_rewrite(docs, remove_passages)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders; overlapping spans share one placeholder.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    detector = pii.PiiDetector.fit(pii.synthetic_examples(spark))
    return _apply_text_rewrite(
        docs, lambda texts_df: pii.redact_pii(texts_df, detector)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids, their checksum, and its position in a 2,048-token sequence.

    All rows are packed, including duplicates and rows with a null id. A null or empty text yields
    only the end token. Chunks of equal length are placed in a deterministic order.
    """
    chunks_df = packing.chunk_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER_FILE)
    )
    packed_df = packing.pack_chunks(chunks_df).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` in `sf_dir`, writing each output under `folder/STAGE`.

    If `folder` is omitted, a new one is used. Rerunning with an existing folder skips completed
    stages and never overwrites data.
    """
    folder = folder or new_output_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for stage_name, stage in STAGES:
        n_attempts = len(list_directory(spark, f"{folder}/{stage_name}"))
        path = f"{folder}/{stage_name}/attempt-{n_attempts}"
        if not is_write_committed(spark, path):
            path = f"{folder}/{stage_name}/attempt-{n_attempts + 1}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _apply_text_rewrite(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `rewrite`, taking only its `text` column, and recompute `n_chars` if present."""
    rewritten_df = rewrite_text(docs, "text", rewrite, added=())
    if "n_chars" not in docs.columns:
        return rewritten_df
    return rewritten_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
