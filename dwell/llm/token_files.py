"""Token ids of a corpus in compact binary files.

Documents are tokenised in the order of their ids and packed into blocks. Once
all tokens are counted, every block is coded on its own with the shared
frequency table, so blocks decode in parallel and a damaged one is noticed.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dwell.llm.files import RecordWriter, read_records
from dwell.llm.range_coder import Table, decode, encode
from dwell.llm.text import IS_SPACE, LOWER, find_words, text_array, utf8

BLOCK_TOKENS = 1 << 19
KNOWN_WORDS = 600_000
_MARKS = string.punctuation.replace("'", "")

PACKED = "part long, number long, doc_ids array<long>, sizes array<long>, ids binary"
INDEX = "part long, number long, doc_ids array<long>, sizes array<long>, file string, offset long, length long"


class WordTokenizer:
    """Encodes texts word by word, remembering the ids of words.

    For tokenizers that drop white space and never join words across it, the
    ids of a text are those of its words in turn. So are those of a word of
    letters and the punctuation after it. Each distinct word of many texts is
    looked up once.
    """

    def __init__(self, path: str, dtype: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.dtype, self.known = Tokenizer.from_file(path), np.dtype(dtype), {"": b""}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, words: list[str], together: int = 1) -> None:
        """Learn new words, ``together`` in one text: where as many ids end a word as there are words, they part them."""
        groups = [words[i : i + together] for i in range(0, len(words), together)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, dtype=self.dtype)
            if len(group) == 1:
                self.known[group[0]] = ids.tobytes()
                continue
            cuts = ((np.flatnonzero(self.ends[ids]) + 1) * self.dtype.itemsize).tolist()
            if len(cuts) == len(group):
                data = ids.tobytes()
                self.known.update((word, data[a:b]) for word, a, b in zip(group, [0, *cuts], cuts))
            else:
                self._encode(group)

    def _ids(self, words: list[str]) -> list[bytes]:
        # Lower case must stay letters: that of İ ends in a mark, which the tokenizer joins to what follows.
        stems = [stem if (stem := word.rstrip(_MARKS)).lower().isalpha() else "" for word in words]
        rests = [word[len(stem) :] for stem, word in zip(stems, words)]
        self._encode([stem for stem in set(stems) if stem not in self.known], together=64)
        self._encode([rest for rest in set(rests) if rest not in self.known])
        return list(map(add, map(self.known.__getitem__, stems), map(self.known.__getitem__, rests)))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null is empty."""
        # Special tokens keep their case; all other text is lower-cased by the tokenizer anyway.
        data, offsets = utf8(texts)
        special = pc.fill_null(pc.match_substring(texts, "<|"), False).to_numpy(zero_copy_only=False)
        data = np.where(np.repeat(special, np.diff(offsets)), data, LOWER[data])
        split = find_words(data, offsets)
        lengths = np.concatenate([[0], np.cumsum(split.ends - split.starts)])
        coded = text_array(data[~IS_SPACE[data]], lengths).dictionary_encode()
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": b""}
        found = self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum([0, *map(len, found)]) // self.dtype.itemsize
        ids = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), self.dtype)))
        data = ids.take(coded.indices).flatten().to_numpy(zero_copy_only=False).tobytes()
        sizes = np.diff(ends)[coded.indices.to_numpy()] * self.dtype.itemsize
        cuts = np.concatenate([[0], np.cumsum(sizes)])[split.first].tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def word_tokenizer(path: str, dtype: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that they share the words it knows."""
    return WordTokenizer(path, dtype)


def _pack(path: str, end_id: int, dtype: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = word_tokenizer(path, dtype), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=dtype).tobytes()
        doc_ids, ids, size = [], [], 0

        def row() -> pa.RecordBatch:
            sizes = [len(x) // len(end) for x in ids]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((part, number, doc_ids, sizes, b"".join(ids)), kinds)],
                                              ["part", "number", "doc_ids", "sizes", "ids"])

        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                some = batch.slice(low, 512)
                doc_ids += some.column("doc_id").to_pylist()
                new = [x + end for x in tokenizer.encode(some.column("text"))]
                ids += new
                size += sum(map(len, new))
                if size >= BLOCK_TOKENS * len(end):
                    yield row()
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if doc_ids:
            yield row()

    return pack


def _count(dtype: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                new = np.bincount(np.frombuffer(ids.as_py(), dtype), minlength=len(total))
                new[: len(total)] += total
                total = new
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return count


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", order_by: tuple[str, ...] = ()) -> DataFrame:
    """Tokenise ``docs`` in ascending order of id, or of the columns ``order_by``, into files under ``folder``; returns the stored index.

    Every document ends with ``end_id``, so a null or empty text is that one
    token. Equal places keep the order of their texts, and null ids come last. The
    tokenizer must drop white space. Other columns are ignored.
    """
    from tokenizers import Tokenizer

    spark, size = docs.sparkSession, Tokenizer.from_file(tokenizer_path).get_vocab_size()
    dtype = "<u2" if size <= 1 << 16 else "<u4"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(order_by)])
    ranges = [F.col(f"_{i}") for i in range(len(order_by))] or [F.col("doc_id").asc_nulls_last()]
    ordered = rows.repartitionByRange(*ranges).sortWithinPartitions(*ranges, "text")
    ordered.select("doc_id", "text").mapInArrow(_pack(tokenizer_path, end_id, dtype), PACKED).write.option("compression", "zstd").parquet(f"{folder}/packed")
    packed = spark.read.schema(PACKED).parquet(f"{folder}/packed")

    # One row per token id of the vocabulary, however many documents there are.
    counted = packed.select("ids").mapInArrow(_count(dtype), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, dtype=np.int64)
    counts[counted["id"].to_numpy()] = counted["n"].to_numpy()
    frequency = Table.from_counts(counts).frequency.astype(np.int64)
    table = spark.createDataFrame(pa.table({"id": np.arange(size), "frequency": frequency}))
    table.coalesce(1).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(frequency)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, writer = Table.from_frequencies(shared.value), None
        for batch in batches:
            for i in range(batch.num_rows):
                writer = writer or RecordWriter(f"{folder}/blocks", ".tokens")
                block = encode(np.frombuffer(batch.column("ids")[i].as_py(), dtype), table)
                place = [pa.array([value]) for value in writer.add(block)]
                kept = [batch.column(c).slice(i, 1) for c in ("part", "number", "doc_ids", "sizes")]
                yield pa.RecordBatch.from_arrays([*kept, *place], ["part", "number", "doc_ids", "sizes", "file", "offset", "length"])
        if writer:
            writer.close()

    packed.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, ids)`` of every stored document, decoded from the files.

    ``start`` counts the tokens of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers, and ``ids_crc32`` is their checksum.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # As many rows as the vocabulary has entries.
    frequency = spark.read.parquet(f"{folder}/frequencies").orderBy("id").toArrow()["frequency"].to_numpy()
    shared = spark.sparkContext.broadcast(frequency)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Table.from_frequencies(shared.value)
        for row, block in read_records(f"{folder}/blocks", batches):
            ids, ends = decode(block, table).astype("<u4"), np.cumsum(row["sizes"])
            cut = [ids[a:b].tobytes() for a, b in zip(ends - row["sizes"], ends)]
            n = len(cut)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, row["part"])), pa.array(np.full(n, row["number"])), pa.array(ends - row["sizes"]), pa.array(row["doc_ids"], pa.int64()),
                 pa.array([len(c) // 4 for c in cut], pa.int64()), pa.array([zlib.crc32(c) for c in cut], pa.int64()), pa.array(cut, pa.binary())],
                ["part", "number", "place", "doc_id", "n_tokens", "ids_crc32", "ids"])

    tokens = index.sortWithinPartitions("file", "offset").mapInArrow(read, "part long, number long, place long, doc_id long, n_tokens long, ids_crc32 long, ids binary")
    sizes = index.select("part", "number", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    before = lambda *by: W.partitionBy(*by).rowsBetween(W.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(before().orderBy("part")), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("size").over(before("part").orderBy("number")), F.lit(0))
    starts = sizes.select("part", "number", within.alias("within")).join(parts, "part")
    start = F.col("base") + F.col("within") + F.col("place")
    return tokens.join(starts, ["part", "number"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32", "ids")
