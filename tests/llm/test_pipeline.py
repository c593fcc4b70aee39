"""The pipeline keeps what it should, stage by stage. Texts are made up for the test."""

import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs a tokenizer file")
def test_decisions_take_effect(spark, tmp_path):
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    texts = [text(90) for _ in range(60)]
    item = text(12)
    rows = [(i, t) for i, t in enumerate(texts)] + [(100, texts[0] + " more"), (101, text(80).replace(" ", "%%% ")), (102, text(60) + " " + item), (103, ""), (104, None)]
    # Further columns have names that the stages use themselves.
    schema = "doc_id long, text string, lang string, source string, n_chars long, _id string, pieces int, doc long"
    spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or ""), "x", 1, i) for i, t in rows], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = [{101, 103, 104}, {100}, {102}]
    left = {i for i, _ in rows}
    for (_, stage), out in zip(corpus_pipeline.STAGES, gone):
        docs = stage(spark, docs, str(tmp_path))
        left -= out
        assert docs.schema == spark.read.parquet(f"{tmp_path}/documents.parquet").schema
        assert {r.doc_id for r in docs.collect()} == left
    done = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in done} <= left and len(done) >= 40


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs a tokenizer file")
def test_tokens_keep_the_order_of_the_mix(spark):
    docs = spark.createDataFrame([(i, f"word{i} " * 300, "ab"[i % 2]) for i in range(40)], "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    tokens = corpus_pipeline.write_token_files(spark, mixed, "").orderBy("start").collect()
    assert [r.doc_id for r in tokens] == [r.doc_id for r in mixed.collect()]
