"""The range coder and token files round-trip exactly."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwell.llm import range_coder, token_files
from dwell.llm.range_coder import Table, decode, encode
from dwell.llm.token_files import read_tokens, write_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 100_000])
def test_coder_round_trip(monkeypatch, n):
    monkeypatch.setattr(range_coder, "LANES", 512)
    monkeypatch.setattr(range_coder, "CHECKPOINT_STEPS", 16)
    symbols = np.minimum(np.random.default_rng(n).geometric(0.01, n), 999).astype("<u2")
    table = Table.from_counts(np.bincount(symbols, minlength=1000))
    block = encode(symbols, table)
    assert (decode(block, table) == symbols).all()
    for first in range(0, n, max(1, n // 7)):
        assert (decode(block, table, first, first + 50) == symbols[first : first + 50]).all()
    if n > 1000:
        assert len(block) - 13 * 8 * 512 < 1.05 * n  # 8.08 bits a symbol, and 13 checkpoints
        with pytest.raises(ValueError):
            decode(block[:-4] + bytes(4), table)


@pytest.mark.skipif(not os.path.exists(PATH), reason="needs a tokenizer file")
def test_files_hold_the_tokenizers_ids(spark, monkeypatch, tmp_path):
    from tokenizers import Tokenizer

    rng = random.Random(8)
    odd = ["don't", "Été,", "éx", "x y", "—.", "a1b2", "...***", "<|endoftext|>", "x<|startoftext|>.", "日本語!", "ΣΑΣ", "'s", "\x1c", "İ", "BELEDİYESİ,", "İ.", "ǅ!", "end.", "End!?", "1,000.5"]
    rows = [(None, "null id"), (5, None), (4, ""), (9, " \n "), (9, "again"), (3, "word " * 30_000)]
    rows += [(i, "".join(rng.choice(odd) + rng.choice([" ", "\n", "\t", "\x0b"]) for _ in range(rng.randrange(60)))) for i in range(20, 120)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("clash"))
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    write_tokens(docs, f"{tmp_path}/tokens", PATH, end_id=1)
    got = read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(PATH), 0
    for r, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens


@pytest.mark.skipif(not os.path.exists(PATH), reason="needs a tokenizer file")
def test_empty_table(spark, tmp_path):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/tokens", PATH, end_id=1)
    assert read_tokens(spark, f"{tmp_path}/tokens").collect() == []
