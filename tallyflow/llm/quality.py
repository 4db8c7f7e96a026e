"""Quality rules for documents: plain limits, then robust outliers per language and source.

Each text is reduced to a few counts.  Texts that are too short or repeat themselves fail at
once.  The others are compared with their own language and source: a minimum-covariance-
determinant estimate finds the centre and spread of the most ordinary three quarters of the
group, and a document is rejected when its Mahalanobis distance from that centre is beyond
what ordinary documents reach.  The estimate starts from several centres and spreads and keeps
the end with the least determinant.  The fewer documents a group has, the more its estimate
leans on that of all documents.  Everything is built from SQL functions and grouped sums; the
texts are read once.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.columns import let, written

#: Space and U+0009 to U+000D end a word.
WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Words in the windows whose repetition counts.
WINDOW = 8

#: Share of a group that the estimate rests on, and the factor that makes the spread of these
#: most ordinary rows consistent with that of all rows (normal, four statistics).
CORE_SHARE = 0.75
CORE_FACTOR = 1.5
REFINEMENTS = 3
#: The estimate of all rows weighs as much as this many rows of a group.
COMMON_ROWS = 100
#: One in a million of normally distributed rows is further out (chi-square, four statistics).
MAX_DISTANCE = 33.4
#: Least standard deviation of each statistic, so that constant ones don't reject at a touch.
STATISTICS = {"word_length": 0.08, "symbols": 0.5, "stutter": 0.5, "repeated_lines": 0.7}


def _repeated_words(words: Column) -> Column:
    """Words that lie in windows found twice or more in this text."""
    def joined(hashes: Column, step: int) -> Column:
        rest = F.size(hashes) - step
        return F.zip_with(F.slice(hashes, F.lit(1), rest), F.slice(hashes, F.lit(step + 1), rest),
                          lambda a, b: F.xxhash64(a, b))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda o: F.filter(o, lambda w, i: (
            F.coalesce(F.get(o, i - 1)["h"] == w["h"], F.lit(False))
            | F.coalesce(F.get(o, i + 1)["h"] == w["h"], F.lit(False)))))
        starts = F.sort_array(F.transform(again, lambda w: w["i"]))
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, zero, lambda acc, i: F.struct(
            (acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n"),
            (i + WINDOW).alias("end")), lambda acc: acc["n"])

    windows = let(
        let(let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: joined(h, 1)),
            lambda h: joined(h, 2)), lambda h: joined(h, 4))
    return F.when(F.size(words) > WINDOW, let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))).otherwise(0)


def text_counts(text: Column) -> Column:
    """A struct of counts over one text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        big = lambda c: c.cast("bigint")
        return F.struct(
            big(F.size(words)).alias("n_words"),
            F.aggregate(words, F.lit(0).cast("bigint"), lambda n, w: n + F.length(w)).alias("word_chars"),
            big(F.regexp_count(text, F.lit(SYMBOLS))).alias("n_symbols"),
            big(let(lines, lambda s: F.size(s) - F.size(F.array_distinct(s)))).alias("n_dup_lines"),
            big(_repeated_words(words)).alias("n_repeat_words"),
            big(F.when(F.size(words) > 1, F.aggregate(F.zip_with(
                F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1),
                lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)).otherwise(0))
            .alias("n_stutters"))

    return let(words, counts)


def _statistics() -> dict[str, Column]:
    """Comparable statistics: shares, smoothed so that short texts don't stand out by chance."""
    share = lambda name: F.log1p(100 * F.col(name) / (F.col("n_words") + 50))
    return {"word_length": F.log((F.col("word_chars") + 275) / (F.col("n_words") + 50)),
            "symbols": share("n_symbols"), "stutter": share("n_stutters"),
            "repeated_lines": share("n_dup_lines")}


NAMES = list(STATISTICS)
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]
#: Columns of an estimate: the centre and the covariance.
CENTRE, SPREAD = [f"m{i}" for i in range(len(NAMES))], [f"c{i}{j}" for i, j in PAIRS]
#: The group of all rows.
EVERYONE = "everyone"


def _moments() -> list[Column]:
    return [F.avg(n).alias(m) for n, m in zip(NAMES, CENTRE)] + [
        (F.covar_pop(NAMES[i], NAMES[j]) * CORE_FACTOR).alias(f"c{i}{j}") for i, j in PAIRS]


def _factored(shape: DataFrame) -> DataFrame:
    """``shape`` with the Cholesky factor ``l..`` of its covariance, no statistic being narrower
    than its least deviation."""
    for i, j in PAIRS:
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        shape = shape.withColumn(f"l{i}{j}", rest / F.col(f"l{j}{j}") if i > j else F.sqrt(
            F.greatest(rest, F.lit(0.0)) + STATISTICS[NAMES[i]] ** 2))
    return shape


def _distance() -> Column:
    """The squared Mahalanobis distance of a row from the centre joined to it."""
    scaled: list[Column] = []
    for i, name in enumerate(NAMES):
        rest = F.col(name) - F.col(f"m{i}")
        for k, y in enumerate(scaled):
            rest = rest - F.col(f"l{i}{k}") * y
        scaled.append(rest / F.col(f"l{i}{i}"))
    return reduce(add, (y * y for y in scaled))


def _starts(rows: DataFrame) -> DataFrame:
    """Where the estimate of each group starts: the medians with the least deviations, the medians
    with the spread of the middle half, and the plain moments."""
    medians = [F.percentile_approx(n, 0.5, 10000).alias(f"q{i}") for i, n in enumerate(NAMES)]
    halves = [((F.percentile_approx(n, 0.75, 10000) - F.percentile_approx(n, 0.25, 10000)) / 1.349).alias(f"h{i}")
              for i, n in enumerate(NAMES)]
    known = rows.groupBy("group").agg(*medians, *halves, *_moments())
    middle = [F.col(f"q{i}").alias(m) for i, m in enumerate(CENTRE)]
    diagonal = lambda value: [(value(i) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in PAIRS]
    shapes = [middle + diagonal(lambda i: F.lit(0.0)), middle + diagonal(lambda i: F.col(f"h{i}") ** 2),
              [F.col(c) for c in CENTRE + SPREAD]]
    return known.select("group", F.posexplode(F.array(*(F.struct(*s) for s in shapes))).alias("start", "s")).select(
        "group", "start", "s.*")


def _counted(docs: DataFrame, keep: Column) -> DataFrame:
    """``keep`` as it is, beside the counts and the language and source of each row."""
    return docs.select(keep, F.to_json(F.struct("lang", "source")).alias("own_group"),
                       text_counts(F.col("text")).alias("c")).select("own_group", "c.*", docs.select(keep).columns[0])


def _prepared(counted: DataFrame) -> DataFrame:
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumnRenamed("own_group", "group").withColumns(_statistics())


def _fit(counted: DataFrame) -> DataFrame:
    """Centre and Cholesky factor for every group.

    The estimates of all starts are refined together.  They are written after each step: tables
    of one row per group and start, which Spark broadcasts by their size, so that a large group
    never has to come together in one task.
    """
    usable = _prepared(counted).filter(~F.col("base_failed")).select("group", *NAMES)
    rows = usable.withColumn("group", F.explode(F.array("group", F.lit(EVERYONE))))
    shape = written(_factored(_starts(rows)), "quality-shape")
    for _ in range(REFINEMENTS):
        placed = rows.join(shape, "group").select("group", "start", *NAMES, _distance().alias("distance"))
        limits = written(placed.groupBy("group", "start").agg(
            F.percentile_approx("distance", CORE_SHARE, 10000).alias("limit"), F.count("*").alias("n")), "quality-limits")
        core = placed.join(limits, ["group", "start"]).filter(F.col("distance") <= F.col("limit"))
        shape = written(_factored(core.groupBy("group", "start").agg(F.first("n").alias("n"), *_moments())), "quality-shape")
    size = reduce(add, (F.log(f"l{i}{i}") for i in range(len(NAMES))))
    best = shape.groupBy("group").agg(F.min_by(F.struct("n", *CENTRE, *SPREAD), F.struct(size, "start")).alias("s"))
    best = written(best.select("group", "s.*"), "quality-shape")
    common = best.filter(F.col("group") == EVERYONE).first()
    if common is None:
        return _factored(best)
    leaning = [((F.col("n") * F.col(c) + COMMON_ROWS * common[c]) / (F.col("n") + COMMON_ROWS)).alias(c)
               for c in CENTRE + SPREAD]
    return written(_factored(best.select("group", *leaning)), "quality-shape")


def _judged(counted: DataFrame, shape: DataFrame) -> DataFrame:
    # joined before anything is worked out from the counts, or Spark would count once for each use
    rows = _prepared(counted.join(shape.withColumnRenamed("group", "own_group"), "own_group", "left"))
    ordinary = F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))
    return rows.withColumn("distance", _distance()).withColumn("kept", ~F.col("base_failed") & ordinary)


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Returns ``doc_id``, the counts, ``base_failed``, ``kept`` and ``distance``.  Null and
    empty texts fail the plain limits.  Null languages and sources form groups of their own.
    Repeated rows are judged alike; other columns are ignored.
    """
    counted = written(_counted(docs, F.col("doc_id")), "quality-counts")
    return _judged(counted, _fit(counted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    Null and empty texts don't pass; repeated rows pass or go together.  Counts are worked out
    anew for the verdict, which costs less than moving the texts to a join.
    """
    fitted = _fit(written(_counted(docs, F.col("doc_id")), "quality-counts"))
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    return _judged(_counted(docs, whole), fitted).filter("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts for all documents."""
    return judge(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
