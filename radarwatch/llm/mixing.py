"""Mixing sources to target weights, by words.

Each source gets a share of the mix by weight, but at most a fixed number of epochs of its own
text; what it can't use goes to the others by weight. Within a source, documents come in the
order of a hash-random key. Prefix sums of their sizes over that order say where the source's
budget ends: documents before that point are taken, the one on it is taken in part.

The order is cut into ranges of the key, so that a source of any size is spread over many tasks:
sums per range come first, then running sums inside each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radarwatch.llm.common import WORD_BREAKS, keep, read_table, words

WEIGHTS = (3, 1, 2)
RANGE_ROWS = 2_000  # expected documents in a range of the key
KEY_SPAN = 1 << 62


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Words each source gives to the mix.

    `sizes` has a row per source with `source` and `source_size`. Sources in code-point order,
    null last, take `weights` in turn. The mix has `share` times all words. A source gives at most
    `max_epochs` times its own; the level w at which all targets min(weight * w, limit) add up to
    the mix is found from running sums over the sources by rising limit per weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double")
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(max_epochs)).withColumn(
        "mix", F.sum("source_size").over(everything) * F.lit(share))
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("mix") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = limited.withColumn("level", left / weight_left)
    # The first source that doesn't reach its limit sets the level for itself and all after it.
    place = F.row_number().over(rising)
    levels = levels.withColumn("place", place)
    level = F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct("place", "level"))).over(everything)["level"]
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def random_key(seed: int) -> Column:
    """A number from 0 to KEY_SPAN that depends on a document's id and text only."""
    return F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit(KEY_SPAN - 1))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Reads `doc_id`, `text` and `source`; gives a row per input row with `size` (its words, null: 0),
    `source_size`, the source's `target` and `taken`. Over a source, `taken` adds up to the target
    rounded to whole words: whole epochs of all its documents, then documents by random key until
    the budget is used up. Null is a source like others. The same input gives the same mix; rows
    that agree in id, text and source are interchangeable.
    """
    sized = keep(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), random_key(seed).alias("key")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sources, weights, share, max_epochs)
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    plan = targets.alias("t").join(sources.alias("s"), same_source).select(
        "t.source", "t.source_size", "t.target",
        F.ceil(F.col("s.n_docs") / RANGE_ROWS).alias("n_ranges"), F.round("t.target").cast("long").alias("budget"))
    plan = keep(plan, "mix-plan")

    keyed = sized.alias("s").join(plan.alias("t"), same_source).select(
        "s.*", "t.source_size", "t.target", "t.budget", "t.n_ranges")
    ranged = keyed.withColumn("range", F.floor(F.col("key") / F.lit(KEY_SPAN) * F.col("n_ranges")).cast("long"))

    range_sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = range_sums.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("in_range", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = placed.alias("s").join(starts.alias("t"), same_source & (F.col("s.range") == F.col("t.range")))

    epochs = F.coalesce(F.floor(F.col("s.budget") / F.col("s.source_size")), F.lit(0))
    rest = F.col("s.budget") - epochs * F.col("s.source_size")
    start = F.col("t.range_start") + F.col("s.in_range")
    partial = F.greatest(F.lit(0), F.least(F.col("s.size"), rest - start))
    return joined.select("s.doc_id", "s.source", "s.key", "s.size", "s.source_size", "s.target",
                         (epochs * F.col("s.size") + partial).cast("long").alias("taken"))


def repeat_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: each row of `docs` as often as the mix takes it, which may be never.

    A source's budget ends at one point of the random order, so a row finds its number of copies
    from that point alone. The document on the point is whole if at least half of it is taken.
    Documents without words are never taken.
    """
    taken = mix_sources(docs, seed=seed, **options)
    epochs = F.floor(F.col("taken") / F.col("size"))
    cuts = taken.where("size > 0").groupBy("source").agg(
        F.min(epochs).alias("epochs"), F.max(F.struct(F.round(F.col("taken") / F.col("size")).alias("copies"), "key")).alias("last"))
    cuts = keep(cuts.select(F.col("source").alias("cut_source"), "epochs", F.when(F.col("last.copies") > F.col("epochs"), F.col("last.key")).alias("cut_key")), "mix-cuts")
    copies = F.col("epochs") + F.coalesce(F.col("key") <= F.col("cut_key"), F.lit(False)).cast("long")
    has_words = F.length(F.translate(F.coalesce("text", F.lit("")), WORD_BREAKS, "")) > 0
    # Whole rows travel as one value, so no column of theirs can clash with those used here.
    whole = docs.where(has_words).select(F.struct("*").alias("document"), random_key(seed).alias("key"))
    cut = whole.join(cuts, F.col("document.source").eqNullSafe(F.col("cut_source")))
    return cut.select("document", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select("document.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document when all sources are mixed."""
    return mix_sources(read_table(spark, root, "documents")).drop("source", "key")
