"""Quality rules whose thresholds come with a guarantee, in native Spark expressions.

Each document gets a severity: how far its worst rule is violated. The rules
are shares of symbols, exclamation marks and capitals, and of repeated lines.
The cutoff above which documents are rejected is not guessed. It is chosen per
stratum (by default the language) from labelled documents, so that at most
``max_false_rejection`` of the good documents are rejected, with probability
``confidence`` over all strata together:

* candidate cutoffs are fixed in advance and tried from lenient to strict;
* a cutoff passes when the exact binomial probability of seeing so few
  rejected good documents, if the true share were ``max_false_rejection``,
  is at most the stratum's error level;
* the first cutoff that fails ends the search, so trying several costs no
  confidence; the error level is divided by the number of strata.

A stratum with too few good labels gets no cutoff and loses no document to
this rule. Base rules for very short and very repetitive texts always hold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonstats.llm.documents import SPACES, put_back, read_table, set_aside, words
from seasonstats.session import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: Candidate cutoffs on the severity, lenient to strict.
CUTOFFS = (1.0, 0.8, 0.6, 0.5, 0.4, 0.3)


def _repeat_words(grams: Column) -> Column:
    """Words covered by windows that occur twice or more, from the windows' fingerprints.

    Sorting (fingerprint, position) puts equal windows side by side. The
    covered words are then the sum of the steps between flagged positions,
    each at most one window long.
    """
    pairs = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def shared(pairs: Column) -> Column:
        def same(k: Column, other: Column) -> Column:
            return F.coalesce(F.get(pairs, k)["g"] == F.get(pairs, other)["g"], F.lit(False))
        flagged = F.filter(pairs, lambda x, k: same(k, k - 1) | same(k, k + 1))
        return F.array_sort(F.transform(flagged, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, x: total + x)

    # One-element arrays bind an intermediate result to a name, so it is computed once.
    positions = F.transform(F.array(pairs), shared)
    return F.get(F.transform(positions, covered), F.lit(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_measures``: counts over the whole text and the severity.

    Null text counts as empty. All other columns are kept as they are.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns]
    split = docs.select(*kept, raw.alias("_text"), words(raw).alias("_words"),
                        F.filter(F.split(raw, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
                        .alias("_lines"))
    n = F.size("_words")
    starts = F.when(n >= WINDOW, F.sequence(F.lit(0), n - WINDOW)).otherwise(F.array().cast("array<int>"))
    grams = F.transform(starts, lambda i: F.xxhash64(
        *[F.get(F.col("_words"), i + j) for j in range(WINDOW)]))
    counted = split.select(
        *kept, n.cast("bigint").alias("_n"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("_symbols"),
        F.regexp_count("_text", F.lit("!")).alias("_shouts"),
        F.regexp_count("_text", F.lit("[A-Z]")).alias("_capitals"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("_dup_lines"),
        grams.alias("_grams"))
    repeats = F.when(F.size(F.array_distinct("_grams")) < F.size("_grams"), _repeat_words(F.col("_grams"))) \
        .otherwise(F.lit(0).cast("bigint"))
    n = F.greatest(F.col("_n"), F.lit(1))
    # A value of 1 means plainly broken: every other word carries a symbol or an
    # exclamation mark, four letters in ten are capitals, or all lines repeat.
    severity = F.greatest(
        F.col("_symbols") / n / 0.5, F.col("_shouts") / n / 0.5,
        F.col("_capitals") / F.greatest(F.col("_chars"), F.lit(1)) / 0.4,
        F.col("_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1)))
    return counted.select(*kept, F.struct(
        F.col("_n").alias("n_words"), F.col("_chars").alias("word_chars"),
        F.col("_symbols").alias("n_symbols"), F.col("_dup_lines").alias("n_dup_lines"),
        repeats.alias("n_repeat_words"), severity.alias("severity")).alias("_measures"))


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (
        100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def _ln_factorial(x: Column) -> Column:
    """ln(x!) by Stirling's series, shifted up by eight so that it is exact to about 1e-13."""
    z = x + F.lit(9.0)
    series = ((z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * z) - 1 / (360 * F.pow(z, F.lit(3.0))) + 1 / (1260 * F.pow(z, F.lit(5.0))))
    shift = F.lit(1.0)
    for k in range(1, 9):
        shift = shift * (x + F.lit(float(k)))
    return series - F.ln(shift)


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p).

    Only terms within forty standard deviations below ``k`` are added; what
    lies further down is below any double when ``k`` is under the mean.
    """
    k, n = k.cast("bigint"), n.cast("bigint")
    lowest = F.greatest(F.lit(0).cast("bigint"), k - F.ceil(F.sqrt(n * p) * 40 + 100))

    def term(j: Column) -> Column:
        return F.exp(_ln_factorial(n) - _ln_factorial(j) - _ln_factorial(n - j)
                     + j * math.log(p) + (n - j) * math.log1p(-p))
    return F.aggregate(F.sequence(lowest, k), F.lit(0.0), lambda total, j: total + term(j))


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang",
                max_false_rejection: float = 0.01, confidence: float = 0.95) -> DataFrame:
    """The strictest certified cutoff per stratum: ``_stratum, cutoff``.

    ``measured`` comes from ``measure`` and has ``doc_id``; ``labels`` has
    ``doc_id`` and ``quality`` (1 for good). Labels without a document, or
    with null quality, are ignored. Documents that fail the base rules are
    gone either way and do not count. Strata without a certified cutoff are
    left out.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    m = F.col("_measures")
    severity = measured.where(~base_failed(m)).select(
        "doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("_stratum"),
        m["severity"].alias("severity"))
    counts = severity.join(good, "doc_id").groupBy("_stratum").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("severity") > c).alias(f"k{i}") for i, c in enumerate(CUTOFFS)])
    levels = F.lit(1 - confidence) / F.greatest(F.count(F.lit(1)), F.lit(1))
    level = counts.agg(levels.alias("_level"))  # one row
    passed = F.lit(True)
    best = F.lit(None).cast("double")
    for i, c in enumerate(CUTOFFS):
        k = F.col(f"k{i}")
        certified = (k < F.col("n") * max_false_rejection) & (
            binomial_at_most(k, F.col("n"), max_false_rejection) <= F.col("_level"))
        passed = passed & certified
        best = F.when(passed, F.lit(c)).otherwise(best)
    return counts.join(F.broadcast(level)).select("_stratum", best.alias("cutoff")).where(
        F.col("cutoff").isNotNull())


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``_failed`` (base rules) and ``_kept`` to measured documents."""
    m = F.col("_measures")
    joined = measured.withColumn("_stratum", F.coalesce(F.col(stratum).cast("string"), F.lit(""))) \
        .join(cutoffs, "_stratum", "left")
    failed = base_failed(m)
    # One comparison that needs the cutoff: Spark would move a condition on the measures alone
    # below their computation and repeat it there.
    kept = m["severity"] <= F.when(failed, F.lit(-1.0)).otherwise(F.coalesce("cutoff", F.lit(float("inf"))))
    return joined.withColumns({"_failed": failed, "_kept": kept}).drop("_stratum", "cutoff")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that pass, with their columns unchanged.

    Measures are taken once for all documents to fit the cutoffs and again
    for the verdicts, which is cheaper than moving every text through a join
    and keeps rows that repeat a ``doc_id`` or have none.
    """
    small = materialize(measure(docs.select("doc_id", "text", stratum)).drop("text"), "quality_measures")
    cutoffs = materialize(fit_cutoffs(small, labels, stratum), "quality_cutoffs")
    used = ("text", stratum)
    return put_back(judge(measure(set_aside(docs, *used)), cutoffs, stratum).where("_kept"), docs, *used)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document.

    Returns one row per row of ``documents``: ``doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, severity``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = materialize(measure(docs).drop("text"), "quality_measures")
    cutoffs = materialize(fit_cutoffs(measured, read_table(spark, data_dir, "labels")), "quality_cutoffs")
    m = F.col("_measures")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(measured, cutoffs).select(
        "doc_id", *[m[c].alias(c) for c in counts], F.col("_failed").alias("base_failed"),
        F.col("_kept").alias("kept"), m["severity"].alias("severity"))
