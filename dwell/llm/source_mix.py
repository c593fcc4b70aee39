"""Mixing sources to target weights, in DataFrame operations only.

The words of a source form one long sequence, cut into blocks of equal length.
A source fills a fixed number of slots of the mix. Each slot draws its output
shard, so the counts of a source over the shards are one multinomial draw, and
is mapped to a block by a pseudorandom permutation of the source's block
numbers, one permutation per pass over the source. Slots meet the documents in
a join on (source, block), and the mix lists their texts by shard and slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dwell.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_SLOTS = 65_536
#: Documents of one source that one task numbers, and slots that one row unfolds to.
CHUNK_ROWS = 4_096
MAX_COPIES = 3
#: Random bits at the head of a slot's number; the other 40 count the slots.
RANDOM_BITS = 23
#: Columns that order the pieces of the mix.
PLACE = ("shard", "slot", "place")
#: Primes above any block count modulo which two of them vanish; the permutation multiplies by the first that does not divide it.
STEPS = (1_000_003, 1_000_033, 1_000_037, 1_000_039)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``(source, stream, source_size, target)`` for ``sizes(source, size)``.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by them. No target exceeds three times its source's size;
    the excess is shared again by weight. With sources in order of how early
    they fill up, the level all others reach is the largest of one quotient
    per source, so no iteration is needed.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("stream") - 1, F.lit(len(weights))) + 1).cast("int"))
    capped = per_source.withColumn("stream", number).withColumn("weight", weight).withColumn("most", MAX_COPIES * F.col("source_size").cast("double"))
    by_fill = W.orderBy(F.col("most") / F.col("weight"), "stream")
    before = F.coalesce(F.sum("most").over(by_fill.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(by_fill.rowsBetween(0, W.unboundedFollowing))
    everything = W.partitionBy()
    level = (F.sum(F.col("source_size").cast("double")).over(everything) - before) / waiting
    levelled = capped.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.select("source", "stream", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def _permuted(slot: Column, n_blocks: Column, stream: Column, seed: int) -> Column:
    """The block that ``slot`` reads: every pass over the source visits all of its blocks once."""
    turn, place = F.floor(slot / n_blocks), F.pmod(slot, n_blocks)
    step = F.coalesce(*[F.when(n_blocks % p != 0, F.lit(p)) for p in STEPS], F.lit(1)).cast("long")
    return F.pmod(place * step + F.pmod(F.xxhash64(F.lit(seed), stream, turn), n_blocks), n_blocks)


def _number_words(sized: DataFrame, n_docs: int) -> DataFrame:
    """Adds ``start``, the number of words of the same source before each document."""
    n_chunks = n_docs // CHUNK_ROWS + 1
    sized = sized.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "row"), F.lit(n_chunks)))
    chunks = sized.groupBy("stream", "chunk").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(W.partitionBy("stream").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1))
    chunks = chunks.select("stream", "chunk", F.coalesce(so_far, F.lit(0)).alias("base"))
    within = F.sum("size").over(W.partitionBy("stream", "chunk").orderBy("doc_id", "row").rowsBetween(W.unboundedPreceding, -1))
    return (sized.withColumn("within", F.coalesce(within, F.lit(0))).join(chunks, ["stream", "chunk"])
            .withColumn("start", F.col("base") + F.col("within")).drop("chunk", "base", "within"))


def _slots(targets: DataFrame, seed: int) -> DataFrame:
    """``(source, stream, block, shard, slot)``: every slot of the mix with the block it reads and the shard it drew.

    No two slots have one number. The numbers begin with random bits, so in
    their order the sources alternate.
    """
    n_blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    n_slots = F.round(F.col("target") * n_blocks / F.col("source_size")).cast("long")
    streams = targets.filter("source_size > 0").select("source", "stream", n_blocks.alias("n_blocks"), n_slots.alias("n_slots")).filter("n_slots > 0")
    before = F.coalesce(F.sum("n_slots").over(W.orderBy("stream").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    n_shards = F.ceil(F.sum("n_slots").over(W.partitionBy()) / SHARD_SLOTS)
    streams = streams.withColumn("before", before).withColumn("n_shards", n_shards)
    groups = streams.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_slots") - 1) / CHUNK_ROWS))))
    # A group is one row that unfolds to many, so its number of partitions is set rather than left to its size.
    groups = groups.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "stream", "group")
    last = F.least(F.col("n_slots"), (F.col("group") + 1) * CHUNK_ROWS) - 1
    slots = groups.withColumn("nth", F.explode(F.sequence(F.col("group") * CHUNK_ROWS, last)))
    slots = slots.withColumn("draw", F.xxhash64(F.lit(seed), "stream", "nth"))
    number = F.shiftleft(F.shiftrightunsigned("draw", 64 - RANDOM_BITS), 63 - RANDOM_BITS) + F.col("before") + F.col("nth")
    return slots.select("source", "stream", _permuted(F.col("nth"), F.col("n_blocks"), F.col("stream"), seed).alias("block"),
                        F.pmod("draw", "n_shards").alias("shard"), number.alias("slot"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """One row per input row: ``doc_id``, ``row``, ``size``, ``source_size``, ``target``, ``taken`` and ``pieces``.

    ``size`` counts words; ``taken`` is how many words the mix takes, repeats
    counted, at most three times ``size``. ``pieces`` lists every slot that
    reads from the document: its ``shard``, its ``slot``, the ``place`` of the
    piece in words from the start of the slot, and the ``first`` word and the
    ``end`` of the piece in the document. ``row`` is a hash of the text, which
    tells rows with one id apart. Null, empty and
    blank texts have size 0 and are never taken; a null source is a source.
    The plan depends only on the rows and ``seed``, not on their order.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                        F.xxhash64(text).alias("row"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sized).checkpoint()
    joined = sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    placed = _number_words(joined.select("d.*", "stream", "source_size", "target"), sized.count()).checkpoint()

    places = F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("places")
    blocks = _slots(targets, seed).groupBy("stream", "block").agg(places)

    end = F.col("start") + F.col("size")
    touched = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))
    parts = placed.filter("size > 0").select("doc_id", "row", "stream", "start", "size", F.explode(touched).alias("block")).join(blocks, ["stream", "block"])
    from_block = F.col("block") * BLOCK_WORDS
    first = F.greatest(from_block, F.col("start"))
    stop = F.least(from_block + BLOCK_WORDS, end)
    piece = F.struct("at.shard", "at.slot", (first - from_block).alias("place"), (first - F.col("start")).alias("first"), (stop - F.col("start")).alias("end"))
    parts = parts.withColumn("at", F.explode("places")).select("stream", "start", piece.alias("piece"))
    taken = parts.groupBy("stream", "start").agg(
        F.sum(F.col("piece.end") - F.col("piece.first")).alias("taken"), F.sort_array(F.collect_list("piece")).alias("pieces"))
    full = placed.withColumn("start", F.when(F.col("size") > 0, F.col("start")))
    return full.join(taken, ["stream", "start"], "left").select(
        "doc_id", "row", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "pieces")


def shard_counts(docs: DataFrame, seed: int = 17, **columns: str) -> DataFrame:
    """``(shard, source, slots)``: how many blocks of each source every output shard of the mix holds."""
    text, source = F.coalesce(columns.get("text_col", "text"), F.lit("")), F.col(columns.get("source_col", "source"))
    targets = source_targets(docs.select(source.alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")))
    return _slots(targets, seed).groupBy("shard", "source").agg(F.count("*").alias("slots"))


def mix_texts(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself, in order of ``shard``, ``slot`` and ``place``: a row for each piece of a document that a slot reads.

    ``docs`` has ``doc_id``, ``text`` and ``source``; its other columns are kept.
    A piece is a run of adjacent words with the white space before them. A slot
    whose block spans several documents gives one row for each of them.
    """
    key = lambda row: F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), row.alias("row")).alias("_key")
    plan = plan_mix(docs, seed=seed).filter("taken > 0").select(key(F.col("row")), "pieces")
    kept = [c for c in docs.columns if c not in PLACE]
    # Equal rows have a plan each, so one of them serves for all.
    rows = docs.select(F.struct(*kept).alias("doc"), key(F.xxhash64(F.coalesce("text", F.lit(""))))).dropDuplicates(["_key"]).join(plan, "_key")
    words = F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = lambda of, p: F.array_join(F.slice(of, (p["first"] + 1).cast("int"), (p["end"] - p["first"]).cast("int")), "")
    # The outer transform splits the text once for all of its pieces.
    pieces = F.transform(F.array(words), lambda of: F.transform("pieces", lambda p: F.struct(*[p[c].alias(c) for c in PLACE], cut(of, p).alias("text"))))
    mixed = rows.select("doc", F.explode(F.flatten(pieces)).alias("piece"))
    new = {"text": F.col("piece.text"), "n_chars": F.length("piece.text").cast("long")}
    return mixed.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in kept], *[F.col("piece")[c].alias(c) for c in PLACE]).orderBy(*PLACE)
