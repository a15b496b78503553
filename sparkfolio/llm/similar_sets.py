"""Links documents that share most of their word shingles: an exact set-similarity join by partition of the universe.

Shingles are dealt into segments by their hash.  Two similar sets differ in few shingles, so of a few more segments than
that some are equal in both; sets meet at the keys of equal segments.  How many segments there are depends on the band
of sizes, and a set takes part in the bands of its own size and of the next larger one.  Keys that many sets share are
dear and not used for pairs.  A set whose other keys don't suffice gets further ones from its cheapest segments with one
shingle left out, and what is still open is compared in blocks.  Every link is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.batches import LOWER, SPACE, flat_bytes, per_value, pieces, read_table, runs, settled, text_slices
from sparkfolio.llm.components import connected_components

#: Keys shared by more sets than this are dear.
FEW = 5
#: Shingles on either side of a block.
BLOCK = 4_000_000
GROWTH = 5 / 4
M1, M2 = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)
SETS = "id long, n_shingles long, node long, odd int, slack array<int>, keys array<long>"
#: Bit of a key that tells that one slice of texts alone shows it to be dear.
HOT = 2


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * M1
    return x ^ (x >> np.uint64(29))


class ShingleSets:
    """Distinct shingle hashes of every text, sorted within each text."""

    def __init__(self, column: pa.Array, words: int):
        data, bounds = flat_bytes(column)
        data = LOWER[data]
        solid = ~SPACE[data]
        starts, ends = runs(solid, bounds)
        border = per_value(starts, bounds)
        coded = pieces(data, starts, ends, solid).dictionary_encode()
        known = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        word = known[coded.indices.to_numpy()]
        count = np.diff(border)
        size = np.minimum(count, words)  # a shorter text is one shingle
        n = np.where(count > 0, count - size + 1, 0)
        text = np.repeat(np.arange(len(n)), n)
        first = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + border[text]
        value = size[text].astype(np.uint64)
        for k in range(words):
            more = k < size[text]
            value[more] = _mix(value[more] * M2 + word[first[more] + k])
        order = np.lexsort((value, text))
        value, text = value[order], text[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
        self.value, self.text = value[new], text[new]
        self.border = np.searchsorted(self.text, np.arange(len(n) + 1))
        self.size = np.diff(self.border)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mix(self.value + M1))))
        self.node = _mix(total[self.border[1:]] - total[self.border[:-1]] + self.size.astype(np.uint64) * M2).view(np.int64)


class Bands:
    """Bands of set sizes, with the most shingles in which two similar sets may differ and the number of segments.

    A similar set lies in the same band or in a neighbouring one.
    """

    def __init__(self, percent: int):
        if not 80 <= percent <= 100:
            raise ValueError("similarity must be from 80 to 100 percent")
        self.first = [1]
        while self.first[-1] < 1 << 31:
            self.first.append(max(self.first[-1] + 1, int(self.first[-1] * GROWTH)))
        self.first = np.array(self.first)
        self.differ = (100 - percent) * 2 * (self.first[1:] - 1) // (100 + percent)
        self.segments = np.where(self.differ > 0, self.differ + self.differ // 8 + 13, 1)

    def of(self, size: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, size, side="right") - 1


def segment_keys(value: np.ndarray, text: np.ndarray, band: np.ndarray, bands: Bands) -> tuple[np.ndarray, ...]:
    """Text, key, first shingle and running sum of each segment that has shingles; ``band`` is given for each text.

    The lowest bit of a key tells an odd band from an even one.
    """
    many = bands.segments[band].astype(np.uint64)[text]
    segment = ((value >> np.uint64(32)) * many) >> np.uint64(32)  # ascends with the value
    new = np.ones(len(value), bool)
    new[1:] = (text[1:] != text[:-1]) | (segment[1:] != segment[:-1])
    first = np.flatnonzero(new)
    total = np.add.reduceat(_mix(value), first) if len(first) else np.zeros(0, np.uint64)
    return text[first], key_of(total, segment[first], band[text[first]]), first, total


def key_of(total: np.ndarray, segment: np.ndarray, band: np.ndarray) -> np.ndarray:
    band = band.astype(np.uint64)
    key = _mix(total + _mix(segment * M2 + band))
    return ((key & ~np.uint64(3)) | (band & np.uint64(1))).view(np.int64)


def _describe(words: int, bands: Bands):
    """Size, node and keys of each set.  Equal sets of a slice give keys once.  Of the sets of a slice that share a key, those
    after the first ``FEW`` + 1 have it marked ``HOT``: they needn't meet the others, so that no key fills a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = ShingleSets(part.column("text"), words)
            band = bands.of(np.maximum(sets.size, 1))
            _, one = np.unique(sets.node, return_index=True)
            own = np.zeros(len(sets.size), bool)
            own[one] = True
            own &= sets.size > 0
            mine = own[sets.text]
            texts, keys, slack = [], [], np.zeros((len(own), 2), np.int64)
            for up in range(2):
                text, key, _, _ = segment_keys(sets.value[mine], sets.text[mine], band + up, bands)
                count, differ = np.bincount(text, minlength=len(own)), bands.differ[band + up]
                used = own & (differ > 0)  # where nothing may differ, only equal sets are similar
                texts.append(text[used[text]])
                keys.append(key[used[text]])
                for t in np.flatnonzero(used & (count <= differ)):  # few segments are filled: empty ones count too
                    every = np.arange(bands.segments[band[t] + up], dtype=np.uint64)
                    value = sets.value[sets.border[t]:sets.border[t + 1]]
                    empty = np.setdiff1d(every, ((value >> np.uint64(32)) * np.uint64(len(every))) >> np.uint64(32))
                    texts.append(np.full(len(empty), t))
                    keys.append(key_of(np.zeros(len(empty), np.uint64), empty, np.full(len(empty), band[t] + up)))
                    count[t] = len(every)
                slack[:, up] = np.where(used, count - differ, 1)
            text, key = np.concatenate(texts), np.concatenate(keys)
            order = np.argsort(key, kind="stable")
            text, key = text[order], key[order]
            hot = np.zeros(len(key), bool)
            hot[FEW + 1:] = key[FEW + 1:] == key[:-FEW - 1]
            back = np.argsort(text, kind="stable")
            cut = np.searchsorted(text[back], np.arange(len(own) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cut), pa.array((key | hot * HOT)[back]))
            both = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * 2), pa.array(slack.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sets.size), pa.array(sets.node, mask=sets.size == 0), pa.array((band & 1).astype(np.int32)), both, lists],
                names=[x.split()[0] for x in SETS.split(", ")])

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (key, a, b) of the sets at each key; where there are over ``FEW``, the members alone (key, a, null).

    Rows come sorted by key and node.
    """

    def judge(key: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
        key, node = key[new], node[new]
        cut = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
        dear = np.repeat(np.diff(cut) > FEW, np.diff(cut))
        keys, a, b = [key[dear]], [node[dear]], []
        for step in range(1, FEW):
            i = np.flatnonzero((key[step:] == key[:-step]) & ~dear[step:])
            keys.append(key[i])
            a.append(node[i])
            b.append(node[i + step])
        other = pa.concat_arrays([pa.nulls(int(dear.sum()), pa.int64()), *map(pa.array, b)])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(a)), other], names=["key", "a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        now = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        hot = (now[0] & HOT) > 0
        if hot.any():
            yield pa.RecordBatch.from_arrays([pa.array(now[0][hot] ^ HOT), pa.array(now[1][hot]), pa.nulls(int(hot.sum()), pa.int64())], names=["key", "a", "b"])
            now = now[0][~hot], now[1][~hot]
            if not len(now[0]):
                continue
        if held and held[0][0][0] == now[0][-1]:
            held.append(now)
            continue
        key, node = (np.concatenate(x) for x in zip(*held, now))
        cut = np.searchsorted(key, key[-1])
        if cut:
            yield judge(key[:cut], node[:cut])
        held = [(key[cut:], node[cut:])]
    if held:
        yield judge(*(np.concatenate(x) for x in zip(*held)))


def _shortened(bands: Bands):
    """Keys of segments as they are and with one shingle left out, for sets (node, n, tokens, dear, short).

    ``short`` tells for even and odd bands how many keys the set lacks.  ``probe`` marks the cheapest segments, those
    with the fewest shingles, that make up for it; dear ones aren't taken.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[np.ndarray]] = [[], [], [], []]
            for row in batch.to_pylist():
                value, dear = np.array(row["tokens"], np.int64).view(np.uint64), np.array(row["dear"], np.int64)
                band = bands.of(np.array([len(value)]))
                for up in range(2):
                    parity = int(band[0] + up) & 1
                    if row["short"][parity] is None:
                        continue
                    text = np.zeros(len(value), np.int64)
                    _, key, first, total = segment_keys(value, text, band + up, bands)
                    size = np.diff(np.append(first, len(value)))
                    free = np.flatnonzero((size > 1) & ~np.isin(key, dear))
                    free = free[np.argsort(size[free], kind="stable")][:row["short"][parity]]
                    probe = np.zeros(len(key), bool)
                    probe[free] = len(free) == row["short"][parity]
                    which = np.repeat(np.arange(len(key)), size)
                    segment = ((value >> np.uint64(32)) * np.uint64(bands.segments[band[0] + up])) >> np.uint64(32)
                    less = key_of(total[which] - _mix(value), segment, np.repeat(band + up, len(value)))
                    for x, y in zip(out, ((key, less), (np.full(len(key), row["node"]), np.full(len(less), row["node"])),
                                          (np.zeros(len(key), bool), np.ones(len(less), bool)), (probe, probe[which]))):
                        x.extend(y)
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], names=["key", "node", "less", "probe"])

    return run


def _compare_block(percent: int):
    """Links between the strays and the members of one block that lie in different components."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, root, stray = (table.column(c).to_numpy() for c in ("node", "root", "stray"))
        tokens = table.column("tokens").chunk(0) if table.num_rows else pa.array([], pa.list_(pa.int64()))
        flat, size = tokens.flatten().to_numpy(), tokens.value_lengths().to_numpy()
        start = np.cumsum(size) - size
        members = np.flatnonzero(~stray)
        inside = np.repeat(~stray, size)
        owner = np.repeat(np.arange(len(size)), size)[inside]
        order = np.argsort(flat[inside], kind="stable")
        value, owner = flat[inside][order], owner[order]
        a, b = [], []
        for i in np.flatnonzero(stray):
            own = flat[start[i]:start[i] + size[i]]
            low, high = np.searchsorted(value, own), np.searchsorted(value, own, side="right")
            n = high - low
            at = np.arange(int(n.sum())) + np.repeat(low - np.cumsum(n) + n, n)
            common = np.bincount(owner[at], minlength=len(size))[members]
            hit = members[(100 + percent) * common >= percent * (size[i] + size[members])]
            hit = hit[root[hit] != root[i]]
            _, one = np.unique(root[hit], return_index=True)  # one link to each component will do
            a.append(np.full(len(one), node[i]))
            b.append(node[hit[one]])
        none = np.zeros(0, np.int64)
        return pa.table({"a": np.concatenate([none, *a]), "b": np.concatenate([none, *b])})

    return run


class SimilarSets:
    """One join: what is known of the sets, and the links found so far."""

    def __init__(self, docs: DataFrame, words: int, percent: int, key: str, text: str):
        self.docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
        self.words, self.percent, self.bands = words, percent, Bands(percent)
        self.sets = settled(self.docs.mapInArrow(_describe(words, self.bands), SETS), "sets")

    def tokens(self, nodes: DataFrame) -> DataFrame:
        """Whole sets (node, tokens) of the given nodes, made again from one text of each."""
        words = self.words

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                sets = ShingleSets(part.column("text"), words)
                lists = pa.ListArray.from_arrays(pa.array(sets.border.astype(np.int32)), pa.array(sets.value.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(sets.node), lists], names=["node", "tokens"])

        ids = settled(self.sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("id").alias("id")).select("id").distinct(), "asked")
        return settled(self.docs.join(ids, "id", "left_semi").mapInArrow(run, "node long, tokens array<long>"), "tokens")

    def verified(self, pairs: DataFrame, tokens: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are similar enough."""
        one, other = (tokens.select(F.col("node").alias(c), F.col("tokens").alias(f"{c}_set")) for c in "ab")
        common = F.size(F.array_intersect("a_set", "b_set"))
        enough = (100 + self.percent) * common >= self.percent * (F.size("a_set") + F.size("b_set"))
        return settled(pairs.join(one, "a").join(other, "b").where(enough).select("a", "b"), "similar")

    def links(self) -> DataFrame:
        """Links that join every two similar sets, if not directly then over others."""
        deal = F.when(F.col("key").bitwiseAND(HOT) > 0, F.col("node")).otherwise(F.col("key"))
        met = settled(self.sets.select(F.explode("keys").alias("key"), "node").repartition(deal)
                      .sortWithinPartitions("key", "node").mapInArrow(_meet, "key long, a long, b long"), "met")
        odd = F.col("key").bitwiseAND(1).cast("int").alias("odd")
        members = met.where("b is null").select("key", F.col("a").alias("node"))
        slack = self.sets.where("keys is not null and node is not null").select("node", F.explode(F.arrays_zip(
            F.array(F.col("odd"), 1 - F.col("odd")).alias("odd"), F.col("slack").alias("slack"))).alias("x")).select("node", "x.odd", "x.slack")
        slack = slack.groupBy("node", "odd").agg(F.max("slack").alias("slack"))
        # similar sets share this many keys that aren't dear; a set that may share none is short
        sure = settled(slack.join(members.groupBy("node", odd).agg(F.countDistinct("key").alias("dear")), ["node", "odd"], "left")
                       .select("node", "odd", "slack", (F.col("slack") - F.coalesce("dear", F.lit(0))).alias("left")), "sure")
        pairs = met.where("b is not null").groupBy("a", "b", odd).agg(F.count("*").alias("n"))
        for c in "ab":
            least = sure.where("left > 1").select(F.col("node").alias(c), "odd", F.col("left").alias(f"{c}_left"))
            pairs = pairs.join(least, [c, "odd"], "left").where(f"{c}_left is null or n >= {c}_left")
        pairs = settled(pairs.select("a", "b").distinct(), "pairs")
        short = sure.where("left <= 0")
        members = settled(members.select("key", "node", odd).join(short.select("node", "odd"), ["node", "odd"], "left_semi").distinct(), "dear")
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(members.select("node")).distinct()
        tokens = self.tokens(nodes)
        found = self.verified(pairs, tokens)
        return self._settle_short(found, members, sure, tokens) if members.take(1) else found

    def _settle_short(self, found: DataFrame, members: DataFrame, sure: DataFrame, tokens: DataFrame) -> DataFrame:
        """Links between short sets, which meet at dear keys (key, node, odd)."""
        # most members of a large group of copies are similar to its centre, the set with the most and commonest keys
        weight = members.join(members.groupBy("key").agg(F.count("*").alias("n")), "key").groupBy("node").agg(F.sum("n").alias("weight"))
        centres = members.join(weight, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("centre"))
        centres = members.join(centres, "key").groupBy(F.col("node").alias("b")).agg(F.max("centre")["node"].alias("a"))
        near = self.verified(centres.where("a <> b"), tokens)
        found = found.union(near)
        # a key is settled once all of its short members hang on one centre
        placed = members.join(near.select(F.col("b").alias("node"), "a"), "node", "left").select("key", "node", "odd", F.coalesce("a", "node").alias("root"))
        split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
        placed = settled(placed.join(split, "key", "left_semi"), "split")
        lacks = (placed.groupBy("node", "odd").agg(F.count("*").alias("n")).join(sure, ["node", "odd"])
                 .select("node", "odd", (F.col("n") - F.col("slack") + 1).cast("int").alias("lacks")).where("lacks > 0"))
        members = settled(placed.join(lacks, ["node", "odd"]), "open")
        if not members.take(1):
            return found
        more, done = self._one_left_out(members, tokens)
        return found.union(more).union(self._in_blocks(members.join(done, ["node", "odd"], "left_anti"), tokens))

    def _one_left_out(self, members: DataFrame, tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Links found where a segment of one set equals that of another but for one shingle, and the sets (node, odd)
        for which this finds all that were missing."""
        lacks = [F.max(F.when(F.col("odd") == k, F.col("lacks"))) for k in range(2)]
        asked = members.groupBy("node").agg(F.collect_set("key").alias("dear"), F.array(*lacks).alias("short"))
        keys = settled(tokens.dropDuplicates(["node"]).join(asked, "node")
                       .mapInArrow(_shortened(self.bands), "key long, node long, less boolean, probe boolean"), "shortened")
        groups = (keys.groupBy("key").agg(F.count("*").alias("n"), F.bool_or("less").alias("l"), F.bool_and("less").alias("all_l"), F.bool_or("probe").alias("p"))
                  .where("l and not all_l and p"))
        odd = F.col("key").bitwiseAND(1).cast("int").alias("odd")
        crowded = keys.where("probe").join(groups.where(F.col("n") > 2 * FEW), "key", "left_semi").select("node", odd)
        small = keys.join(groups.where(F.col("n") <= 2 * FEW), "key", "left_semi")
        whole, less = (small.where(w).select("key", F.col("node").alias(c), F.col("probe").alias(f"{c}_probe")) for w, c in (("not less", "a"), ("less", "b")))
        pairs = whole.join(less, "key").where("a <> b and (a_probe or b_probe)").select("a", "b").distinct()
        done = keys.where("probe").select("node", odd).distinct().join(crowded, ["node", "odd"], "left_anti")
        return self.verified(pairs, tokens), done

    def _in_blocks(self, members: DataFrame, tokens: DataFrame) -> DataFrame:
        """Links between sets that only dear keys bring together: all but the largest component of such a group are
        compared with the whole group, in blocks of bounded size."""
        lead = members.groupBy("key").agg(F.min("node").alias("b"))
        groups = connected_components(members.join(lead, "key").select(F.col("node").alias("a"), "b"))
        nodes = members.select("node", "root").distinct().join(groups.select("node", F.col("root").alias("all")), "node", "left")
        nodes = settled(nodes.withColumn("all", F.coalesce("all", "node")).join(tokens.dropDuplicates(["node"]), "node"), "rest")
        parts = nodes.groupBy("all", "root").agg(F.sum(F.size("tokens")).alias("n"))
        parts = parts.groupBy("all").agg(F.max_by("root", "n").alias("main"), F.ceil(F.sum("n") / BLOCK).cast("int").alias("parts"),
                                         F.ceil((F.sum("n") - F.max("n")) / BLOCK).cast("int").alias("blocks")).where("blocks > 0")
        nodes = nodes.join(parts, "all").withColumn("at", F.xxhash64("node"))
        own_part, own_block = F.pmod("at", F.col("parts")).cast("int"), F.pmod("at", F.col("blocks")).cast("int")
        one = nodes.where("root <> main").withColumns({"block": own_block, "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "stray": F.lit(True)})
        other = nodes.withColumns({"part": own_part, "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "stray": F.lit(False)})
        return settled(one.unionByName(other).select("all", "block", "part", "node", "root", "stray", "tokens").groupBy("all", "block", "part")
                       .applyInArrow(_compare_block(self.percent), "a long, b long"), "compared")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of each document's shingle set and its group: (key, n_shingles, component_id).

    Two documents are linked if their sets of ``words``-word shingles have ``percent`` or more of their union in common;
    ``component_id`` is the smallest key reachable.  Only A to Z are lower-cased.  A text of fewer words is one shingle;
    null texts and texts without words have none and stay alone.  ``key`` is a non-null long; repeated keys keep a row each.
    """
    join = SimilarSets(docs, words, percent, key, text)
    roots = connected_components(join.links())
    own = join.sets.select("id", "n_shingles", "node")
    nodes = own.where("node is not null").groupBy("node").agg(F.min("id").alias("first")).join(roots, "node", "left")
    nodes = settled(nodes.select("node", F.coalesce("root", "node").alias("root"), "first"), "nodes")
    labels = settled(nodes.join(nodes.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("node", "component_id"), "labels")
    alone = own.where("node is null").select(F.col("id").alias(key), "n_shingles", F.col("id").alias("component_id"))
    return own.join(labels, "node").select(F.col("id").alias(key), "n_shingles", "component_id").union(alone)


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_documents(read_table(spark, base_dir, "documents"))
