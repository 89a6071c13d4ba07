"""Test end to end that the packed sequences reflect every pipeline stage."""

from collections import defaultdict

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, length, upper
from tokenizers import Tokenizer

import corpus_pipeline
from strayhit.llm.queries import PACKING_TOKENIZER_FILE
from strayhit.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from strayhit.storage import checkpoint_as_table
from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents, generate_text


def decode_packed_documents(chunks_df):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER_FILE))
    ids_by_doc = defaultdict(list)
    for row in sorted(chunks_df.collect()):
        ids_by_doc[row.doc_id] += np.frombuffer(row.token_ids, TOKEN_ID_DTYPE).tolist()
    return {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}


def test_removes_low_quality_text_duplicates_repeated_passages_and_pii(spark, tmp_path):
    clean_texts = [generate_text(300, seed) for seed in range(8)]
    passage = generate_text(55, "passage")
    # The email address is fictitious.
    texts = [
        f"{passage} {clean_texts[0]}",
        f"{passage}\n{clean_texts[1]}",
        f"{clean_texts[2]} jo@example.com",
    ]
    texts += [*clean_texts[3:], clean_texts[3], f"{clean_texts[4]} postscript"]
    texts += ["too short", None, generate_text(99).replace(" ", "$$$ ")]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = dict(enumerate(clean_texts)) | {2: f"{clean_texts[2]} <EMAIL>"}
    assert (
        decode_packed_documents(corpus_pipeline.run(spark, str(tmp_path))) == expected
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, odd_docs):
    docs = checkpoint_as_table(
        odd_docs.withColumn("n_chars", length("text").cast("long"))
    )
    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        result_df = stage(spark, docs, "")
        rows = result_df.collect()
        assert result_df.dtypes == docs.dtypes and 8 in {row.doc_id for row in rows}
        assert all(list(row[4:-1]) == CONFLICTING_COLUMNS for row in rows)
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
    assert pack_stage(spark, docs, "").where("piece = 0").count() == docs.count()


def test_rerun_skips_completed_stages(spark, tmp_path, monkeypatch):
    calls = []

    def uppercase_text(_, docs, __):
        calls.append("shout")
        return docs.withColumn("text", upper("text"))

    def fail_once(_, docs, __):
        calls.append("fail")
        return docs.where(assert_true(col("doc_id") > 2 - len(calls)).isNull())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", uppercase_text), ("b", fail_once)]
    )
    make_documents(spark, ["text"]).write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).first().text
        == "TEXT"
    )
    assert calls == ["shout", "fail", "fail"]


def test_empty_corpus_produces_no_sequences(spark, tmp_path, no_docs):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
