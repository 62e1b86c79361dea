"""Documents with nearly the same word shingles, and the groups they form.

Two documents link when their sets of four-word shingles have a Jaccard similarity of at least
0.85. The join is exact and treats sets by size:

* Small sets list their subsets. A link needs a common subset that lacks at most 15% of either
  set, so documents with an equal subset link by their sizes alone.
* Large sets go through inverted lists. Shingles have one order for all documents, rare ones first;
  linked sets share one among the first 15%. Only those are posted. Candidates are compared in full.

The boundary is where listing subsets would cost more than posting and comparing.

Large groups of near copies don't produce all their pairs. In each list, every document is first
compared with the one that has the fewest rare shingles. After that, only documents of the same
list that aren't connected yet are paired. Documents with equal sets count as one throughout.
Sets are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radarwatch.llm.common import keep, pieces, read_table
from radarwatch.llm.components import components

WORDS = 4
PERCENT = 85
FREQUENT = 16  # documents from which on a shingle counts as frequent
MAX_FREQUENT = 1 << 20  # frequent shingles that tasks are told; others are ordered as rare ones
FEW_IDS = 2_000_000  # document ids that may be sent to every executor (16 MB)
COUNTED_AT_ONCE = 1 << 21  # shingles a task holds to find repeated ones
CHUNK = 1 << 18  # bytes of a text hashed at a time
_odd = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


_rng = np.random.default_rng(7)  # a fixed start: every worker needs the same numbers
_letters = _rng.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_letters[32] = 0
_STEP = 0x2545F4914F6CDD1B
_plain = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of _STEP and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.array([1] + [x] * (size - 1), np.uint64)) for x in (_STEP, pow(_STEP, -1, 1 << 64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _odd[0]
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word, in order. A-Z are lower-cased; space and tab to return separate words.

    A word's hash is a sum over its bytes, each weighted by its place, so one pass serves all words.
    """
    data, at, found = (text or "").encode().translate(_plain), 0, []
    while at < len(data):
        end = len(data)
        if end - at > CHUNK:  # cut before a word; only a longer word makes a longer piece
            end = data.rfind(b" ", at, at + CHUNK) + 1 or data.find(b" ", at + CHUNK) + 1 or end
        part = np.frombuffer(data, np.uint8, end - at, at)
        letters = part != 32
        starts = np.flatnonzero(letters & ~np.concatenate([[False], letters[:-1]]))
        if len(starts):
            power, inverse = _powers(max(CHUNK, 1 << (len(part) - 1).bit_length()))
            found.append(_mixed(np.add.reduceat(_letters[part] * power[:len(part)], starts) * inverse[starts]))
        at = end
    return np.concatenate(found or [np.empty(0, np.uint64)])


def shingle_set(text: str | None, size: int = WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles. A text of fewer words is one shingle; no words, none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(size, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total = (total + hashes[k:k + len(total)]) * _odd[1 + k % 4]
        total ^= total >> np.uint64(32)
    total = np.sort(_mixed(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def sketch(shingles: np.ndarray) -> bytes:
    """For each value of the hashes' last bits, whether an odd number of shingles has it.

    Two sketches differ in no more bits than the sets differ in shingles.
    """
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(n: int, a: bytes, other_n: int, b: bytes) -> bool:
    """Whether two sets may reach PERCENT, by their sizes and sketches. Never wrong about a pair that does."""
    size = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, size), 0) for x in (a, b))
    apart = int.from_bytes((a ^ b).tobytes()).bit_count()
    return (100 + PERCENT) * apart <= (100 - PERCENT) * (n + other_n)


def set_id(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    total = _mixed(shingles + _odd[2]).sum() if len(shingles) else np.uint64(0)
    return int(_mixed(np.array([total + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def pack_set(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each hash, enough to tell the shingles of two sets apart."""
    return np.ascontiguousarray(shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:]).tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 5, 8), np.uint8)
    out[:, 3:] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def _missing(size: int, percent: int = PERCENT) -> int:
    """Shingles of a set that a linked set may lack, at most."""
    return size * (100 - percent) // 100


def subsets_listed(size: int) -> int:
    return sum(comb(size, k) for k in range(_missing(size) + 1))


def choose_boundary(sizes: dict[int, int]) -> int:
    """The largest size whose sets list subsets, from the number of sets of each size.

    Costs are bytes moved: 24 for a subset; 28 for a posting, and 22 for each shingle of a set that
    is compared in full (its text once, its hashes twice).
    """
    best, gain, total = 0, 0, 0
    for size in range(1, 1 + max(sizes, default=0)):
        posted = 28 * (_missing(size) + 1) + 22 * size
        listed = 24 * subsets_listed(size)
        total += sizes.get(size, 0) * (posted - listed)
        if total > gain:
            best, gain = size, total
        if listed > 100 * posted:
            break
    return best


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document (doc_id, set, n), with the sketch where a task first meets the set; and
    rows without n for shingles that sets of this task share (set: the shingle, doc_id: how many sets)."""
    seen, held, size = set(), [], 0

    def shared() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
        many = counts > 1
        none = [None] * int(many.sum())
        return batch(counts[many], values[many].view(np.int64), none, none)

    def batch(ids, sets, sizes, sketches) -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in (ids, sets, sizes)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(sketches, pa.binary())], ["doc_id", "set", "n", "sketch"])

    for part in pieces(batches):
        sets, sizes, sketches = [], [], []
        for text in part.column("text"):
            shingles = shingle_set(text.as_py())
            sets.append(set_id(shingles))
            sizes.append(len(shingles))
            new = len(shingles) and sets[-1] not in seen
            sketches.append(sketch(shingles) if new else None)
            if new:
                seen.add(sets[-1])
                held.append(shingles)
                size += len(shingles)
        yield batch(part.column("doc_id"), sets, sizes, sketches)
        if size > COUNTED_AT_ONCE:
            yield shared()
            seen, held, size = set(), [], 0
    yield shared()


def frequent_shingles(described: DataFrame) -> np.ndarray:
    """Shingles of FREQUENT sets or more, at most MAX_FREQUENT of the most frequent, sorted.

    Only those that repeat inside a task are counted, which finds all that matter. The list decides
    the order of shingles and so the join's speed; its result is the same with any list.
    """
    counts = keep(described.where("n is null").groupBy("set").agg(F.sum("doc_id").alias("n")).where(F.col("n") >= FREQUENT), "frequent-shingles")
    room, least = MAX_FREQUENT, None
    for level in counts.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect():
        room -= level["count"]
        if room < 0:
            break
        least = 2 ** level["level"]
    if least is None:
        return np.empty(0, np.uint64)
    rows = counts.where(F.col("n") >= least).select("set").toArrow().column("set")
    return np.sort(rows.to_numpy().view(np.uint64))


def _post(docs: DataFrame, boundary: int, frequent: np.ndarray) -> DataFrame:
    """Keys under which sets meet: (key, set, n, place).

    For subsets, `place` is minus the subset's size. For posted shingles it is the number of
    shingles before it in the common order.
    """
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, common = set(), known.value
        for part in pieces(batches):
            keys, sets, sizes, places = [], [], [], []

            def add(found: np.ndarray, at: np.ndarray) -> None:
                keys.append(found)
                places.append(at)
                sets.append(np.full(len(found), name))
                sizes.append(np.full(len(found), n))

            for text in part.column("text"):
                shingles = shingle_set(text.as_py())
                name, n = set_id(shingles), len(shingles)
                if not n or name in seen:
                    continue
                if len(seen) < 1 << 20:
                    seen.add(name)
                if n <= boundary:
                    for size in range(n - _missing(n), n + 1):
                        subsets = [set_id(shingles[list(c)]) for c in combinations(range(n), size)]
                        add(np.array(subsets, np.int64), np.full(len(subsets), -size))
                if 100 * n > PERCENT * boundary:
                    if len(common):
                        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                        shingles = shingles[np.argsort(common[at] == shingles, kind="stable")]
                    first = shingles[:_missing(n) + 1]
                    add(first.view(np.int64), np.arange(len(first)))
            if keys:
                columns = [np.concatenate(c) for c in (keys, sets, sizes, places)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                                                 ["key", "set", "n", "place"])

    return docs.select("text").mapInArrow(post, "key long, set long, n int, place int")


def _may_link(n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
    """Whether enough shingles are left after the places of a common one."""
    left = F.least(n - place, other_n - other_place)
    return (100 + PERCENT) * left >= PERCENT * (n + other_n)


def _linked(pairs: DataFrame, described: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs of sets (a, b) whose similarity reaches PERCENT.

    Sketches rule out most pairs; the others are compared by their whole texts.
    """
    @F.arrow_udf("boolean")
    def near(*columns: pa.Array) -> pa.Array:
        return pa.array([may_be_similar(*row) for row in zip(*(c.to_pylist() for c in columns))], pa.bool_())

    sketches = described.where("sketch is not null").select("set", "n", "sketch").dropDuplicates(["set"])
    both = pairs.join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b")
    pairs = keep(both.where(near("n_a", "sketch_a", "n_b", "sketch_b")).select("a", "b"), "pairs")
    needed = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    holders = described.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id")).join(needed, "set")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            found = [shingle_set(t.as_py()) for t in part.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(map(set_id, found), pa.int64()), pa.array([pack_set(s) for s in found], pa.binary())], ["set", "shingles"])

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = (unpack_set(x.as_py()) for x in (a, b))
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= PERCENT * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    ids = keep(holders.select("doc_id").distinct(), "compared-ids")
    if ids.count() <= FEW_IDS:
        ids = F.broadcast(ids)
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    # Both joins read the one exchange that removes repeated sets.
    table = texts.select("text").mapInArrow(sets, "set long, shingles binary").dropDuplicates(["set"])
    left, right = table.toDF("a", "shingles_a"), table.toDF("b", "shingles_b")
    return keep(pairs.join(left, "a").join(right, "b").where(similar("shingles_a", "shingles_b")).select("a", "b"), "linked")


def link_sets(docs: DataFrame, described: DataFrame) -> DataFrame:
    """Links (a, b) between different sets that connect all sets that similarity connects."""
    sizes = described.where("n > 0").groupBy("n").count()
    small = {r["n"]: r["count"] for r in sizes.where("n <= 100").collect()}
    boundary = choose_boundary(small)
    posted = _post(docs, boundary, frequent_shingles(described))

    # In each list, the first set: the smallest one, or the one with the fewest rarer shingles.
    order = Window.partitionBy("key", F.col("place") < 0).orderBy("place", "n", "set")
    first = lambda name: F.first(name).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"first_{name}")
    last = F.last("set").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    lists = posted.select("*", first("set"), first("n"), first("place"), last.alias("last"), F.lag("set").over(order).alias("before"))
    # Lists of a single set go, and so do rows that repeat a set.
    lists = keep(lists.where("last != first_set and (before is null or before != set)").drop("last", "before"), "lists")

    common = -F.col("place")
    by_subset = lists.where((F.col("place") < 0) & (F.col("set") != F.col("first_set"))).where(
        100 * common >= PERCENT * (F.col("n") + F.col("first_n") - common)).select(F.col("set").alias("a"), F.col("first_set").alias("b"))

    shared = lists.where((F.col("place") >= 0))
    firsts = shared.where(F.col("set") != F.col("first_set")).where(
        _may_link(F.col("n"), F.col("place"), F.col("first_n"), F.col("first_place")))
    firsts = firsts.select(F.greatest("set", "first_set").alias("a"), F.least("set", "first_set").alias("b")).distinct()
    links = keep(by_subset.union(_linked(firsts, described, docs)).distinct(), "first-links")

    # Sets of a list that are still apart from its first set meet all others they aren't connected with.
    known = components(links)
    named = shared.join(known.select(F.col("node").alias("set"), "component"), "set", "left").join(
        known.select(F.col("node").alias("first_set"), F.col("component").alias("first_component")), "first_set", "left")
    named = keep(named.select("key", "set", "n", "place", "first_set", F.coalesce("component", "set").alias("component"),
                              F.coalesce("first_component", "first_set").alias("first_component")), "named-lists")
    apart = named.where("component != first_component").alias("x")
    y = named.alias("y")
    both_apart = F.col("y.component") != F.col("y.first_component")
    rest = apart.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & (F.col("y.set") != F.col("x.first_set"))
                      & (~both_apart | (F.col("x.set") > F.col("y.set"))) & _may_link(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place")))
    rest = rest.select(F.greatest("x.set", "y.set").alias("a"), F.least("x.set", "y.set").alias("b")).distinct()
    return links.union(_linked(rest, described, docs))


def similar_groups(docs: DataFrame) -> DataFrame:
    """The group of each document: doc_id, n_shingles, component_id (the group's smallest doc_id).

    Reads `doc_id` and `text`; one row per input row. Documents without words have no shingles and
    are alone. Rows with equal texts always share a group, also under one id.
    """
    described = keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_describe, "doc_id long, set long, n long, sketch binary"), "described")
    groups = components(link_sets(docs, described)).withColumnRenamed("node", "set")
    rows = described.where("n is not null")
    lowest = rows.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("low")).join(groups, "set", "left")
    lowest = keep(lowest.select("set", "low", F.coalesce("component", "set").alias("component")), "group-members")
    smallest = lowest.groupBy("component").agg(F.min("low").alias("component_id"))
    named = lowest.join(smallest, "component").select("set", "component_id")
    grouped = rows.where("n > 0").join(named, "set").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return grouped.union(rows.where("n = 0").select("doc_id", F.lit(0).cast("long"), "doc_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal documents over all documents."""
    return similar_groups(read_table(spark, root, "documents"))
