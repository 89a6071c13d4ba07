"""Queries that run each operator with production settings over the full tables in a data directory.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`, `n_chars`) and
`pages.parquet` (`page_id`, `url`). Large outputs, such as token ids and texts, are returned as
digests so that runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession

from strayhit.filesystem import file_size, is_file
from strayhit.llm import (
    bpe,
    near_duplicates,
    packing,
    pii,
    quality,
    sharding,
    substrings,
    urls,
)
from strayhit.llm.columns import WHITESPACE_CHARS
from strayhit.llm.tokens import resolve_tokenizer_path
from strayhit.operators.frames import with_columns
from strayhit.sources.datasets import table_path
from strayhit.storage import checkpoint

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)

# Reference implementation of `repeated_passages` in DuckDB SQL.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 35 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word, is_whole AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

_ROW_GROUP_BYTES = 128 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file that would otherwise use one task."""
    path = table_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    if is_file(spark, path) and file_size(spark, path) <= _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    vocabulary = bpe.Vocabulary.load(resolve_tokenizer_path(BPE_RANKS_FILE))
    encoded = bpe.encode_texts(read_documents(spark, data_dir), vocabulary)
    summary_cols = ["doc_id", "n_tokens", "ids_sha256"]
    hashed = with_columns(encoded, ids_sha256="sha2(token_ids, 256)")
    decoded = bpe.decode_tokens(hashed, vocabulary, keep=summary_cols)
    return decoded.selectExpr(*summary_cols, "sha2(decoded, 256) AS decoded_sha256")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return near_duplicates.find_near_duplicates(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the quality filter."""
    return quality.evaluate_quality(read_documents(spark, data_dir)).drop("text_hash")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return word counts and a digest of the remaining text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = substrings.remove_repeated_passages(docs)
    normalized_text = (
        rf"trim(regexp_replace(text, r'[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]', ' '))"
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    docs = read_documents(spark, data_dir)
    chunks = packing.chunk_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER_FILE)
    )
    return packing.pack_chunks(
        with_columns(chunks, ids_crc32="crc32(token_ids)").drop("token_ids")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    text_bytes = "binary(coalesce(text, ''))"
    doc_metadata = read_documents(spark, data_dir).selectExpr(
        "doc_id",
        f"length({text_bytes}) + 1L AS size",
        f"crc32({text_bytes}) AS text_crc32",
        f"xxhash64({text_bytes}) AS digest",
    )
    docs = checkpoint(doc_metadata)
    assignments = sharding.assign_shards(
        docs.drop("digest"), sharding.link_equal_values(docs, "digest")
    )
    shard_exprs = ("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard")
    return assignments.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans. The counts and the digest cover only the base spans."""

    def serialize_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    detector = pii.PiiDetector.fit(pii.synthetic_examples(spark))
    findings = pii.find_pii(read_documents(spark, data_dir), detector)
    return with_columns(findings, base="filter(spans, s -> s.is_base)").selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{k}'))) AS n_{k}"
            for k in pii.BASE_KINDS
        ),
        f"sha2({serialize_spans_sql('base')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rules, falling back to a model trained on the rule-labelled URLs."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    model = urls.UrlModel.fit(urls.label_by_rules(pages, URL_RULES))
    return urls.filter_urls(pages, URL_RULES, model)
