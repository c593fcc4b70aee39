"""Exact Jaccard join of documents on word shingles, size-aware.

A document is the set of its five-word shingles. Equal sets form one class and
only classes are compared. All shingles have one global order, the rarest first,
so two sets with a Jaccard similarity of 0.75 must share shingles within the first
quarter of each. A document with more than a quarter of its own has no keys, and a
passage that many documents hold is a key only where it is most of the text. What
a set is looked up by depends on its size:

* small sets are light: every pair of shingles from that quarter is a key, so
  unlike sets rarely meet;
* large sets are heavy: each shingle of the quarter is a key, and the sets in
  its inverted list are compared.

The boundary is the size where the pairs would cost more than the lists. Sets
that meet are compared by size, then by a bitmap that bounds how much they share,
and the few left in full; connected classes form one component.

In a long list all are first compared with one member. Whoever that leaves in
another component is then compared with the whole list inside tasks, a tile of
the list with another at a time, and only links that join components come out.
Links are counted in the same way within each component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.llm import blocks
from dwell.llm.components import components
from dwell.llm.text import chunks, find_words, hash_windows, hash_words, mix, utf8
from dwell.session import ensure_checkpoint_dir

#: A key of an inverted list costs as much as this many keys made of two shingles.
LIST_COST = 4
BLOCK_BYTES = 2 << 20
#: Lists up to this length are compared pair by pair; in longer ones all are first compared with one member.
SHORT_LIST = 24
#: Bitmaps compared at once take about this much memory.
COMPARED_BYTES = 4 << 20
#: Sets of a tile, and shingles by which two tiles are compared at once.
TILE, COLUMNS = 1000, 4096

SENT = """bucket int, keys binary, owners binary, doc_ids array<long>, sizes array<long>, classes array<long>,
set_class long, n long, sketch binary, shingles binary"""


def quarter(n: np.ndarray | int, percent: int = 75):
    """How many first shingles of a set of ``n`` must include a shared one."""
    return n - -(-percent * n // 100) + 1


def light_below(percent: int) -> int:
    """The size from which pairs of shingles cost more than inverted lists."""
    n = 2
    while (p := quarter(n, percent)) * (p + 1) // 2 <= LIST_COST * p:
        n += 1
    return n


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted by text and hash; a shorter text is one shingle."""
    words = find_words(data, offsets)
    hashes = hash_words(data, words, lower=True)
    found, at = hash_windows(hashes, words.owner, width)
    owner = words.owner[at]
    counts = np.diff(words.first)
    for length in range(1, width):
        short = np.flatnonzero(counts == length)
        whole = np.full(len(short), length, dtype=np.uint64)
        for step in range(length):
            whole = mix(whole) + hashes[words.first[short] + step]
        found, owner = np.concatenate([found, mix(whole)]), np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], owner[new]


def _block_sets(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(table["text"])
    parts = [(low, *shingle_sets(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], width)) for low, high in chunks(offsets)]
    return np.concatenate([found for _, found, _ in parts]), np.concatenate([owner + low for low, _, owner in parts])


def _level(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts).astype(np.uint8)


def _ask(width: int, n_ranges: int):
    """Sends every shingle of a block, as 32 bits of its hash, to the range of hashes that it falls in."""

    def ask(table: pa.Table) -> pa.Table:
        hashes = np.unique(_block_sets(table, width)[0])
        bounds = blocks.range_bounds(hashes, n_ranges)
        full = np.flatnonzero(np.diff(bounds))
        short = hashes.astype(np.uint32)
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "block": pa.array(np.full(len(full), table["block"][0].as_py()), pa.int32()),
            "hashes": pa.array([short[bounds[i] : bounds[i + 1]].tobytes() for i in full], pa.binary()),
        })

    return ask


def _spread(table: pa.Table) -> pa.Table:
    """Answers each block with the level of its shingles: the logarithm of how many blocks have them."""
    blobs = table["hashes"].to_pylist()
    bounds = np.concatenate([[0], np.cumsum([len(b) // 4 for b in blobs])])
    _, which, counts = np.unique(np.frombuffer(b"".join(blobs), np.uint32), return_inverse=True, return_counts=True)
    levels = _level(counts)[which]
    marks = [levels[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.table({"block": table["block"].cast(pa.int32()), "bucket": table["bucket"].cast(pa.int32()), "marks": pa.array(marks, pa.binary())})


def _answered(hashes: np.ndarray, replies: pa.Table, n_ranges: int) -> np.ndarray:
    """The levels from all ranges, aligned with the sorted ``hashes`` of a block."""
    bounds = blocks.range_bounds(hashes, n_ranges)
    levels = np.zeros(len(hashes), np.uint8)
    for bucket, marks in zip(replies["bucket"].to_pylist(), replies["marks"].to_pylist()):
        levels[bounds[bucket] : bounds[bucket + 1]] = np.frombuffer(marks, np.uint8)
    return levels


def _send(width: int, percent: int, n_ranges: int):
    boundary = light_below(percent)

    def send(table: pa.Table, replies: pa.Table) -> pa.Table:
        hashes, owner = _block_sets(table, width)
        n = np.bincount(owner, minlength=table.num_rows)
        first = np.concatenate([[0], np.cumsum(n)])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)))])
        classes = mix(sums[first[1:]] - sums[first[:-1]] + n.astype(np.uint64))

        distinct = np.unique(hashes)
        spread = _answered(distinct, replies, n_ranges)
        _, one_doc = np.unique(classes, return_index=True)
        kept = np.isin(owner, one_doc)
        hashes, owner = hashes[kept], owner[kept]
        values, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
        spread = spread[np.searchsorted(distinct, values)]
        level = np.where(spread > 0, spread, _level(times))[which]

        order = np.lexsort((hashes, level, owner))
        ranked, owner_r, maybe_r = hashes[order], owner[order], level[order] > 0
        starts = np.searchsorted(owner_r, np.arange(table.num_rows))
        rank = np.arange(len(ranked)) - starts[owner_r]
        reach = quarter(n, percent)
        heavy = (n[owner_r] * 100 >= percent * boundary) & (rank < reach[owner_r]) & maybe_r
        keys, owners = [ranked[heavy]], [owner_r[heavy]]
        light = (n[owner_r] < boundary) & (n[owner_r] > 1) & (rank < reach[owner_r] + 1) & maybe_r
        values, holders = ranked[light], owner_r[light]
        for gap in range(1, quarter(boundary, percent) + 2):
            both = holders[gap:] == holders[:-gap]
            keys.append(mix(values[:-gap][both] + mix(values[gap:][both])))
            owners.append(holders[gap:][both])
        keys, owners = mix(np.concatenate(keys)), np.concatenate(owners)

        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        bounds = blocks.range_bounds(keys, n_ranges)
        rows = [{"bucket": int(i), "keys": keys[bounds[i] : bounds[i + 1]].tobytes(), "owners": classes[owners[bounds[i] : bounds[i + 1]]].tobytes()}
                for i in np.flatnonzero(np.diff(bounds))]
        rows.append({"doc_ids": table["doc_id"].to_pylist(), "sizes": n.tolist(), "classes": classes.view(np.int64).tolist()})
        begins = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=table.num_rows))])
        signed = classes.view(np.int64)
        for i in np.unique(owners):
            own = slice(begins[i], begins[i + 1])
            # Shingles that no other class has are never shared, so only their number matters.
            shared_ones = np.sort(hashes[own][level[own] > 0])
            rows.append({"set_class": int(signed[i]), "n": len(hashes[own]), "sketch": sketch(hashes[own]), "shingles": shared_ones.tobytes()})
        return pa.Table.from_pylist(rows, SENT_SCHEMA)

    return send


SENT_SCHEMA = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                         ("sizes", pa.list_(pa.int64())), ("classes", pa.list_(pa.int64())), ("set_class", pa.int64()), ("n", pa.int64()),
                         ("sketch", pa.binary()), ("shingles", pa.binary())])


def _meet(table: pa.Table) -> pa.Table:
    """Pairs of classes with a common key; a long list gives pairs with its least class, and its members."""
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
    owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    keys, owners = keys[new], owners[new]
    _, start, counts = np.unique(keys, return_index=True, return_counts=True)
    length, begin = np.repeat(counts, counts), np.repeat(start, counts)
    long = length > SHORT_LIST
    pairs = [np.stack([owners[begin[long]], owners[long]], axis=1)]
    for gap in range(1, SHORT_LIST):
        at = np.flatnonzero(~long[gap:] & (keys[gap:] == keys[:-gap]))
        pairs.append(np.stack([owners[at], owners[at + gap]], axis=1))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    member = np.concatenate([np.zeros(len(pairs), np.int64), keys[long].view(np.int64)])
    return pa.table({
        "a": np.concatenate([pairs[:, 0], owners[long]]),
        "b": np.concatenate([pairs[:, 1], owners[begin[long]]]),
        "list": pa.array(member, mask=np.arange(len(member)) < len(pairs)),
        "members": np.concatenate([np.zeros(len(pairs), np.int64), length[long]]),
    })


def sketch(shingles: np.ndarray) -> bytes:
    """A bitmap of four to eight bits for each shingle, with the bits of all shingles set."""
    size = 8 << max(0, int(len(shingles) - 1).bit_length() - 1)
    bits = np.zeros(size, dtype=bool)
    bits[shingles & shingles.dtype.type(size - 1)] = True
    return np.packbits(bits).tobytes()


def most_shared(x: np.ndarray, y: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """At most so many shingles are common to sets of ``n`` and ``m`` with these sketches, one pair a row.

    A bit that only one sketch has stands for at least one shingle that only its
    set has. The longer bitmaps are folded to the length of the shorter.
    """
    size = min(x.shape[1], y.shape[1])
    x, y = (np.bitwise_or.reduce(s.reshape(len(s), -1, size), axis=1) for s in (x, y))
    only_x, only_y = (np.bitwise_count(s).sum(axis=1, dtype=np.int64) for s in (x & ~y, y & ~x))
    return np.minimum(n - only_x, m - only_y)


def _by_sketch(batch: pa.RecordBatch, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The bound of :func:`most_shared` for every pair, with sketches of equal lengths taken together."""
    x, y = batch.column("x"), batch.column("y")
    lengths = np.stack([pc.binary_length(x).to_numpy(), pc.binary_length(y).to_numpy()], axis=1)
    shared = np.zeros(len(n), np.int64)
    for pair in np.unique(lengths, axis=0):
        alike = np.flatnonzero((lengths == pair).all(axis=1))
        step = max(1, COMPARED_BYTES // int(pair.sum()))
        for at in (alike[i : i + step] for i in range(0, len(alike), step)):
            bitmaps = (np.frombuffer(b"".join(c.take(pa.array(at)).to_pylist()), np.uint8).reshape(len(at), -1) for c in (x, y))
            shared[at] = most_shared(*bitmaps, n[at], m[at])
    return shared


def _in_full(batch: pa.RecordBatch, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    sets = ((np.frombuffer(s.as_py(), np.uint64) for s in batch.column(c)) for c in ("x", "y"))
    return np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)], np.int64)


def _compare(percent: int, full: bool):
    def compare(batches):
        for batch in batches:
            n, m = batch.column("n").to_numpy(), batch.column("m").to_numpy()
            both = (_in_full if full else _by_sketch)(batch, n, m)
            yield batch.select(["a", "b", "n", "m"]).filter(pa.array(100 * both >= percent * (n + m - both)))

    return compare


def _alike(n: str, m: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough; sets travel only for pairs that sizes and sketches leave."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = pairs.join(sets.select(F.col("set_class").alias("a"), "n"), "a")
    pairs = pairs.join(sets.select(F.col("set_class").alias("b"), F.col("n").alias("m")), "b").filter(_alike("n", "m", percent))
    for column, full in (("sketch", False), ("shingles", True)):
        pairs = pairs.join(sets.select(F.col("set_class").alias("a"), F.col(column).alias("x")), "a")
        pairs = pairs.join(sets.select(F.col("set_class").alias("b"), F.col(column).alias("y")), "b")
        pairs = pairs.select("a", "b", "n", "m", "x", "y").mapInArrow(_compare(percent, full), "a long, b long, n long, m long").checkpoint()
    return pairs.select("a", "b")


def shared(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``x`` has in common with each of ``y``: a product of two tables of zeros and ones."""
    common = np.intersect1d(np.unique(np.concatenate(x)), np.unique(np.concatenate(y)), assume_unique=True)
    total, sides = np.zeros((len(x), len(y)), np.float32), []
    for sets in (x, y) if len(common) else ():
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(common, values), len(common) - 1)
        known = common[at] == values
        order = np.argsort(at[known], kind="stable")
        sides.append((at[known][order], owner[known][order], len(sets)))
    for low in range(0, len(common), COLUMNS):
        tables = []
        for at, owner, n in sides:
            a, b = np.searchsorted(at, [low, low + COLUMNS])
            table = np.zeros((n, min(COLUMNS, len(common) - low)), np.float32)
            table[owner[a:b], at[a:b] - low] = 1
            tables.append(table)
        total += tables[0] @ tables[1].T
    return total


def _spanning(rows: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    """Of links between rows ``x`` and ``y``, as many as join the roots that all of them join."""
    pairs, first = np.unique(np.stack([rows["root"][x], rows["root"][y]], axis=1), axis=0, return_index=True)
    above: dict[int, int] = {}

    def top(root: int) -> int:
        while (up := above.get(root, root)) != root:
            root = up
        return root

    links = []
    for (one, other), i in zip(pairs.tolist(), first.tolist()):
        one, other = top(one), top(other)
        if one != other:
            above[max(one, other)] = min(one, other)
            links.append((int(rows["set_class"][x[i]]), int(rows["set_class"][y[i]])))
    return links


def _compare_tiles(percent: int, count: bool):
    """Compares pairs of tiles of one group: returns how many links each set has, or links that join components."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("i", "ascending"), ("j", "ascending")])
        names = ["group", "i", "j", "tile", "set_class", "root", "apart", "n"]
        columns = {name: table[name].to_numpy() for name in names}
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        new = np.ones(len(sets) + 1, dtype=bool)
        new[1:-1] = np.any([columns[name][1:] != columns[name][:-1] for name in ("group", "i", "j")], axis=0)
        found = []
        for low, high in zip(np.flatnonzero(new)[:-1].tolist(), np.flatnonzero(new)[1:].tolist()):
            rows = {name: column[low:high] for name, column in columns.items()}
            left, right = (np.flatnonzero(rows["tile"] == rows[side][0]) for side in ("i", "j"))
            if not count:  # in turn, those apart of each tile with all of the other
                ways = [(left[rows["apart"][left]], right), (right[rows["apart"][right]], left)]
            else:
                ways = [(left, right)]
            for x, y in ways:
                if not len(x) or not len(y):
                    continue
                n, m, both = rows["n"][x][:, None], rows["n"][y][None, :], shared([sets[low + i] for i in x], [sets[low + i] for i in y])
                linked = (100 * both >= percent * (n + m - both)) & (x[:, None] != y[None, :])
                if count:
                    found += zip(rows["set_class"][x].tolist(), linked.sum(axis=1).tolist())
                    if rows["i"][0] != rows["j"][0]:
                        found += zip(rows["set_class"][y].tolist(), linked.sum(axis=0).tolist())
                else:
                    a, b = np.nonzero(linked & (rows["root"][x][:, None] != rows["root"][y][None, :]))
                    found += _spanning(rows, x[a], y[b])
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return compare


def _by_tile(rows: DataFrame, sets: DataFrame, percent: int, count: bool, n_tasks: int) -> DataFrame:
    """Compares the sets of each ``group``, of ``members`` sets, in pairs of tiles; groups of any size spread over tasks."""
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    rows = rows.withColumn("tile", F.pmod(F.xxhash64("set_class"), tiles).cast("int"))
    pair = F.explode(F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: F.struct(F.least("tile", t).alias("i"), F.greatest("tile", t).alias("j"))))
    rows = rows.withColumn("pair", pair).select("group", "pair.i", "pair.j", "tile", "set_class", "root", "apart")
    rows = rows.join(sets.select("set_class", "n", "shingles"), "set_class")
    return rows.groupBy(F.pmod(F.xxhash64("group", "i", "j"), F.lit(n_tasks))).applyInArrow(_compare_tiles(percent, count), "a long, b long")


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75,
                  count_links: bool = False) -> DataFrame:
    """One row per input row: ``n_shingles``, ``component_id``, ``class_id``, and ``n_links`` if asked for.

    Two documents link when ``percent`` of all their shingles are common to
    both; ``component_id`` is the least id reachable by links, ``class_id`` the
    least id with an equal set, ``n_links`` the number of other classes that
    link with it directly. Words are compared with A-Z lower-cased. A text
    with fewer than ``width`` words is one shingle; a null, empty or blank text
    has none, links with nothing and keeps its own id. Null ids count as larger
    than all others. Texts of any length count whole, and other columns are
    ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    dealt, n = blocks.text_blocks(docs, id_col, text_col, BLOCK_BYTES)
    n_ranges = max(1, n // 4)
    asked = dealt.groupBy("block").applyInArrow(_ask(width, n_ranges), blocks.REQUEST)
    replies = asked.groupBy("bucket").applyInArrow(_spread, blocks.ANSWER)
    sent = dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(_send(width, percent, n_ranges), SENT).checkpoint()

    met = sent.filter("bucket is not null").select("bucket", "keys", "owners").groupBy("bucket").applyInArrow(_meet, "a long, b long, list long, members long").checkpoint()
    sets = sent.filter("set_class is not null").select("set_class", "n", "sketch", "shingles").dropDuplicates(["set_class"])
    links = _links(met.select("a", "b").filter("a <> b"), sets, percent)
    roots = components(links).checkpoint()

    members = met.filter("list is not null").select(F.col("list").alias("group"), "members", F.col("a").alias("set_class"), F.col("b").alias("least"))
    rooted = members.join(roots.withColumnRenamed("node", "set_class"), "set_class", "left").withColumn("root", F.coalesce("root", "set_class"))
    of_least = roots.select(F.col("node").alias("least"), F.col("root").alias("least_root"))
    rooted = rooted.join(of_least, "least", "left").withColumn("apart", F.col("root") != F.coalesce("least_root", "least"))
    divided = rooted.filter("apart").select("group").distinct()
    more = _by_tile(rooted.join(divided, "group", "left_semi"), sets, percent, False, n).checkpoint()
    if not more.isEmpty():
        links = links.union(more)
        roots = components(links).checkpoint()

    rows = sent.filter("doc_ids is not null").select(F.inline(F.arrays_zip("doc_ids", "sizes", "classes"))).toDF("doc_id", "n_shingles", "class")
    rows = rows.withColumn("class", F.when(F.col("n_shingles") > 0, F.col("class")))
    classes = rows.filter("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("class_id"))
    classes = classes.join(roots.withColumnRenamed("node", "class"), "class", "left")
    classes = classes.withColumn("root", F.coalesce("root", "class")).checkpoint()
    least = classes.groupBy("root").agg(F.min("class_id").alias("component_id"))
    classes = classes.join(least, "root").select("class", "root", "class_id", "component_id")
    found = ["doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("class_id", "doc_id").alias("class_id")]
    if count_links:
        linked = roots.join(roots.groupBy("root").agg(F.count("*").alias("members")), "root")
        linked = linked.select(F.col("root").alias("group"), "root", F.col("node").alias("set_class"), "members", F.lit(False).alias("apart"))
        counts = _by_tile(linked, sets, percent, True, n).groupBy(F.col("a").alias("class")).agg(F.sum("b").alias("n_links"))
        classes = classes.join(counts, "class", "left")
        found.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return rows.join(classes, "class", "left").select(*found)
