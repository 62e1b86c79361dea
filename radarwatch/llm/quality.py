"""Quality rules: plain minimum rules, then robust multivariate outliers.

Each text gives a few counts (symbols, repeated lines, repeated three-word windows, word lengths).
Turned into rates on a root scale, they form a vector. For every language and source, the centre and
scatter of the bulk of the vectors are estimated by minimum covariance determinant: from several
starts, repeatedly keep the rows nearest to the estimate and estimate again from those, until the
determinant falls no further; the start that ends with the smallest one wins. The fewer documents a
source has, the more its estimate leans towards that of the whole language. Documents whose squared
Mahalanobis distance is beyond a far quantile of the chi-square distribution are rejected.

Everything is a DataFrame expression; only sums and quantiles per group are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radarwatch.llm.common import WORD_BREAKS, keep, read_table, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

FEATURES = ("word_length", "symbol_rate", "line_repeat_rate", "word_repeat_rate")
#: Spread added to each feature's variance: differences of this size never count as outlying.
FLOORS = (0.10, 0.10, 0.15, 0.15)
#: Medians of the chi-square distribution by degrees of freedom, 1 to 6, to scale distances.
CHI2_MEDIANS = (0.455, 1.386, 2.366, 3.357, 4.351, 5.348)
FALSE_ALARMS = 1e-6  # share of ordinary documents that may lie beyond the cut-off
CORE_SHARE = 0.7  # rows of a group that the estimate rests on
RANDOM_STARTS = 2
SETTLED = 0.001  # an estimate is final when a step lowers its determinant by less than this share
STEADY = 200  # group size at which a source's own estimate weighs as much as its language's


def chi2_cutoff(share: float, degrees: int = len(FEATURES)) -> float:
    """The value that a chi-square variable with an even number of degrees exceeds with probability `share`."""
    tail = lambda x: math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if tail(middle) > share else (low, middle)
    return high


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)` with the value computed once per row."""
    return F.transform(F.array(value), then)[0]


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window which occurs at least twice in the text."""
    def windows(w: Column) -> Column:
        heads = F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
        return F.array_sort(F.transform(heads, lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))

    def repeats(s: Column) -> Column:
        same = lambda x, other: F.coalesce(x["h"] == F.get(s, other)["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    return let(tokens, lambda w: let(windows(w), lambda s: let(repeats(s), covered)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, with doc_id, lang, source and the whole row as `document`.
    Null texts count as empty.

    n_words; word_chars (characters in words); n_symbols (characters of SYMBOLS); n_lines (lines
    with a word); n_dup_lines (such lines that equal an earlier one); n_repeat_words.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda value, chars: F.char_length(F.translate(value, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, WORD_BREAKS) > 0)
    lines = let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    tokens = let(words(F.col("text")), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    counted = docs.select("doc_id", "lang", "source", F.struct("*").alias("document"), tokens.alias("w"), lines.alias("l"),
                          without(text, WORD_BREAKS).alias("c"), (F.char_length(text) - without(text, SYMBOLS)).alias("s"))
    long = lambda value, name: value.cast("long").alias(name)
    return counted.select("doc_id", "lang", "source", "document", long(F.col("w.n"), "n_words"), long(F.col("c"), "word_chars"),
                          long(F.col("s"), "n_symbols"), long(F.col("l.all"), "n_lines"),
                          long(F.col("l.all") - F.col("l.distinct"), "n_dup_lines"), long(F.col("w.repeated"), "n_repeat_words"))


def _features() -> dict[str, Column]:
    n = F.greatest("n_words", F.lit(1))
    return {"word_length": F.log(F.greatest(F.col("word_chars") / n, F.lit(1.0))),
            "symbol_rate": F.sqrt(F.col("n_symbols") / n),
            "line_repeat_rate": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
            "word_repeat_rate": F.sqrt(F.col("n_repeat_words") / n)}


def _triangle(covariance: Callable[[int, int], Column], size: int) -> Column:
    """The Cholesky factor of a covariance matrix as a struct of columns l_ij."""
    def row(sofar: Column | None, i: int, j: int) -> Column:
        seen = lambda a, b: sofar[f"l_{a}{b}"]
        rest = reduce(lambda total, k: total - seen(i, k) * seen(j, k), range(j), covariance(i, j))
        value = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / seen(j, j)
        kept = [sofar[f"l_{a}{b}"].alias(f"l_{a}{b}") for a, b in places[:places.index((i, j))]]
        return F.struct(*kept, value.alias(f"l_{i}{j}"))

    places = [(i, j) for i in range(size) for j in range(i + 1)]
    build = lambda sofar, at: row(sofar, *places[at]) if at == len(places) - 1 else let(row(sofar, *places[at]), lambda s: build(s, at + 1))
    return build(None, 0)


def _distance(features: tuple[str, ...]) -> Column:
    """Squared Mahalanobis distance of a row from its group's `centre` under its `factor`."""
    solved: list[Column] = []
    for i, name in enumerate(features):
        rest = F.col(name) - F.col("centre")[i]
        for j, earlier in enumerate(solved):
            rest = rest - F.col("factor")[f"l_{i}{j}"] * earlier
        solved.append(rest / F.col("factor")[f"l_{i}{i}"])
    return reduce(lambda a, b: a + b, [x * x for x in solved])


def _starts(vectors: DataFrame, group: str, features: tuple[str, ...]) -> DataFrame:
    """First centres and covariances v_ij of each group: medians with quartile distances, all rows, and
    small random sets of distinct rows."""
    size = len(features)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    drawn = lambda start: F.array(*[F.min_by(F.array(*features), F.xxhash64(*features, F.lit(start), F.lit(n))) for n in range(size + 1)])
    found = vectors.groupBy(group).agg(
        *[F.percentile_approx(f, [0.25, 0.5, 0.75]).alias(f"q_{i}") for i, f in enumerate(features)],
        F.array(*[F.avg(f) for f in features]).alias("mean"), *[F.covar_pop(features[i], features[j]).alias(f"v_{i}{j}") for i, j in pairs],
        F.array(*[drawn(n) for n in range(RANDOM_STARTS)]).alias("drawn"))
    start = lambda centre, covariance: F.struct(F.array(*centre).alias("centre"), *[covariance(i, j).alias(f"v_{i}{j}") for i, j in pairs])
    average = lambda rows, value: F.aggregate(rows, F.lit(0.0), lambda total, r: total + value(r)) / (size + 1)
    entry = lambda i: lambda r: r[i]
    of_drawn = lambda rows: let(F.array(*[average(rows, entry(i)) for i in range(size)]), lambda c: start(
        [c[i] for i in range(size)], lambda i, j: average(rows, lambda r: (r[i] - c[i]) * (r[j] - c[j]))))
    quartile = lambda i, at: F.col(f"q_{i}")[at].cast("double")
    starts = F.concat(
        F.array(start([quartile(i, 1) for i in range(size)], lambda i, j: F.pow((quartile(i, 2) - quartile(i, 0)) / 1.349, 2) if i == j else F.lit(0.0)),
                start([F.col("mean")[i] for i in range(size)], lambda i, j: F.col(f"v_{i}{j}"))),
        F.transform("drawn", of_drawn))
    return found.select(group, F.posexplode(starts).alias("start", "fit")).select(group, "start", "fit.*")


def robust_estimates(vectors: DataFrame, group: str, features: tuple[str, ...] = FEATURES, floors: tuple[float, ...] = FLOORS,
                     core_share: float = CORE_SHARE) -> DataFrame:
    """Centre, scatter factor and distance scale of each group by minimum covariance determinant.

    `vectors` must be cheap to read repeatedly. Group keys may not be null. Constant features and
    groups of one row are fine: `floors` keeps every scatter invertible. `volume` is the square root
    of the determinant.
    """
    size = len(features)
    factor = _triangle(lambda i, j: F.col(f"v_{i}{j}") + (F.lit(floors[i] ** 2) if i == j else F.lit(0.0)), size).alias("factor")
    distance = _distance(features)
    volume = reduce(lambda a, b: a * b, [F.col("factor")[f"l_{i}{i}"] for i in range(size)])
    fits = keep(_starts(vectors, group, features).select(group, "start", "centre", factor).withColumns({"volume": F.lit(float("inf")), "moved": F.lit(True)}), "quality-start")
    while not fits.where("moved").isEmpty():  # each round lowers a determinant, and `floors` bounds them from below
        # The fits are few rows per group; the vectors stay where they are, however large a group is.
        placed = vectors.join(fits.where("moved").drop("volume", "moved"), group).withColumn("distance", distance)
        cuts = keep(placed.groupBy(group, "start").agg(F.percentile_approx("distance", core_share).alias("cut")), "quality-cuts")
        sums = placed.join(cuts, [group, "start"]).where("distance <= cut").groupBy(group, "start").agg(
            F.array(*[F.avg(f) for f in features]).alias("centre"),
            *[F.covar_pop(features[i], features[j]).alias(f"v_{i}{j}") for i in range(size) for j in range(i + 1)])
        step = sums.select(group, "start", "centre", factor).withColumn("volume", volume)
        both = fits.join(step.select(group, "start", F.struct("centre", "factor", "volume").alias("next")), [group, "start"], "left")
        lower = F.coalesce(F.col("next")["volume"] < F.col("volume"), F.lit(False))
        moved = F.coalesce(F.col("next")["volume"] < F.col("volume") * math.sqrt(1 - SETTLED), F.lit(False))
        fits = keep(both.select(group, "start", *[F.when(lower, F.col("next")[c]).otherwise(F.col(c)).alias(c) for c in ("centre", "factor", "volume")],
                                moved.alias("moved")), "quality-fits")
    best = keep(fits.groupBy(group).agg(F.min_by(F.struct("centre", "factor", "volume"), F.struct("volume", "start")).alias("fit"))
                .select(group, "fit.*"), "quality-best")
    medians = vectors.join(best, group).withColumn("distance", distance).groupBy(group).agg(F.percentile_approx("distance", 0.5).alias("median"))
    scale = F.greatest(F.col("median") / CHI2_MEDIANS[size - 1], F.lit(1.0))
    return keep(best.join(medians, group).select(group, "centre", "factor", "volume", scale.alias("scale")), "quality-scale")


def steadied_estimates(sizes: DataFrame, estimates: DataFrame, steady: int = STEADY) -> DataFrame:
    """Centre and scatter factor of each `pair`, mixed from its own estimate and its `language`'s.

    The own one weighs n / (n + steady) with n = `count` documents. The scatter is that of the mixture,
    so it also covers the way from one centre to the other: a source with a style of its own isn't far out.
    """
    size = len(FEATURES)
    part = lambda key, name: estimates.select(F.col("group").alias(key), F.struct("centre", "factor", "scale").alias(name))
    both = sizes.join(part("pair", "own"), "pair").join(part("language", "all"), "language")
    own = F.col("count") / (F.col("count") + steady)
    scatter = lambda e, i, j: F.col(e)["scale"] * reduce(lambda a, b: a + b, [F.col(e)["factor"][f"l_{i}{k}"] * F.col(e)["factor"][f"l_{j}{k}"] for k in range(j + 1)])
    apart = lambda i: F.col("own")["centre"][i] - F.col("all")["centre"][i]
    mixed = both.select("pair", F.array(*[own * F.col("own")["centre"][i] + (1 - own) * F.col("all")["centre"][i] for i in range(size)]).alias("centre"),
                        *[(own * scatter("own", i, j) + (1 - own) * scatter("all", i, j) + own * (1 - own) * apart(i) * apart(j)).alias(f"v_{i}{j}")
                          for i in range(size) for j in range(i + 1)])
    return mixed.select("pair", "centre", _triangle(lambda i, j: F.col(f"v_{i}{j}"), size).alias("factor"))


def quality_verdicts(docs: DataFrame, false_alarms: float = FALSE_ALARMS, steady: int = STEADY, whole: bool = False) -> DataFrame:
    """Text statistics of each document, whether it fails the minimum rules, and whether it is kept.

    Reads doc_id, text, lang and source; one row per input row. `base_failed`: fewer than
    MIN_WORDS words or more than MAX_REPEATED_PERCENT of them in repeated windows. `kept`: passes
    these and lies within reach of its group's estimate (`distance`, squared; null where base_failed):
    the chi-square distribution goes beyond that with probability `false_alarms`.
    Null languages and sources are groups of their own. Estimates of small groups lean towards their
    language's; `steady` is the group size at which both weigh the same. With `whole`, each row also has its input row as `document`.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stats = text_statistics(docs).withColumn("base_failed", failed)
    stats = keep(stats if whole else stats.drop("document"), "quality-statistics")
    label = lambda name: F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit("null"))
    stats = stats.withColumns({"language": label("lang"), "pair": F.concat_ws("\n", label("lang"), label("source"))})
    passed = stats.where(~F.col("base_failed"))
    sizes = passed.groupBy("pair", "language").count()
    vectors = passed.select(F.explode(F.array("pair", "language")).alias("group"), *[c.alias(n) for n, c in _features().items()])
    estimates = robust_estimates(keep(vectors, "quality-vectors"), "group")
    by_pair = keep(steadied_estimates(sizes, estimates, steady), "quality-estimates")
    judged = stats.join(by_pair, "pair", "left").withColumns(_features())
    distance = F.when(~F.col("base_failed"), _distance(FEATURES))
    return judged.withColumn("distance", distance).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= chi2_cutoff(false_alarms))).alias("kept"), "distance", *["document"] * whole)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts over all documents."""
    return quality_verdicts(read_table(spark, root, "documents"))
