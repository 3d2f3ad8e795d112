"""Mixing sources to target weights with a bounded number of repetitions.

A source's weight is its share of the corpus's length raised to an exponent. One is the
natural mix, zero gives every source the same weight. The exponent is found by
bisection, so that the weights reach a target entropy or no source repeats
more often than allowed. Each source then fills its budget with passes over
its documents; every pass deals them into blocks in a new random order and the
last pass stops where the budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epispark.llm.decontamination import UNSPACED
from epispark.llm.storage import stored

BLOCK_WORDS = 250_000
# Where all scripts without spaces lie. A text without such characters counts
# the same by white space alone, which is several times faster.
BEYOND = r"[\x{0E00}-\x{1FFF}\x{2E80}-\x{10FFFF}]"


def weights_at(shares: dict[str, float], exponent: float) -> dict[str, float]:
    """Shares raised to the exponent, normalised."""
    raised = {s: math.exp(exponent * math.log(p)) for s, p in shares.items() if p > 0}
    total = sum(raised.values())
    return {s: w / total for s, w in raised.items()}


def entropy(weights: dict[str, float]) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def repetitions(shares: dict[str, float], weights: dict[str, float]) -> dict[str, float]:
    """Passes over each source when the least repeated one is read once."""
    passes = {s: weights[s] / shares[s] for s in weights}
    least = min(passes.values(), default=1.0)
    return {s: p / least for s, p in passes.items()}


def fit_exponent(shares: dict[str, float], target_entropy: float | None, most_passes: float | None) -> float:
    """The flattest mix (smallest exponent from 0 to 1) that keeps within the
    target entropy and the repetition limit, whichever are given. A target
    below the natural mix's entropy gives the natural mix."""

    def fits(exponent: float) -> bool:
        weights = weights_at(shares, exponent)
        if target_entropy is not None and entropy(weights) > target_entropy + 1e-12:
            return False
        return most_passes is None or max(repetitions(shares, weights).values(), default=1.0) <= most_passes + 1e-12

    if fits(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    most_passes: float | None = 1.5,
    budget_words: int | None = None,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
    length: Column | None = None,
) -> DataFrame:
    """The mix as one row per use of a document: doc_id, source, words, pass
    (from 0), block and ``place`` from 0 to 1, by which to order the mix so
    that every stretch of it holds the sources in their weights.

    ``docs`` needs doc_id, source and text. By default the budget is the
    smallest at which every document is used at least once; a smaller
    ``budget_words`` leaves documents out, a larger one repeats more. A null
    source is a source of its own. Null, empty and blank texts count as one
    word, so they are placed like any other. Rows that repeat an id are
    documents of their own.

    Lengths are counted in words, and in scripts without spaces in characters,
    which both come close to a tokenizer's count. ``length`` takes their
    place where the real number of tokens is known.
    """
    text = F.coalesce("text", F.lit(""))
    each = F.regexp_count(text, F.lit(rf"[{UNSPACED}]|[^\s{UNSPACED}]+"))
    counted = F.when(text.rlike(BEYOND), each).otherwise(F.regexp_count(text, F.lit(r"\S+")))
    words = F.greatest(F.lit(1), F.coalesce(length, F.lit(1)) if length is not None else counted)
    sized = stored(docs.select("doc_id", "source", words.cast("long").alias("words"), F.monotonically_increasing_id().alias("row")), "mix-sizes")
    plan = _budgets(sized, target_entropy, most_passes, budget_words, block_words)

    same_source = F.col("source").eqNullSafe(F.col("planned"))
    draw = lambda *what: F.xxhash64(F.lit(seed), *what)
    passes = sized.join(F.broadcast(plan), same_source).select("doc_id", "source", "words", "row", "budget", "own", "blocks", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("pass"))
    dealt = passes.withColumn("block", F.pmod(draw("row", "pass"), "blocks"))
    # Blocks are placed by their totals, and documents then within their block.
    key = ["source", "pass", "block"]
    blocks = stored(dealt.groupBy(*key).agg(F.sum("words").alias("size"), F.first("own").alias("own"), F.first("budget").alias("budget")), "mix-blocks")
    order = Window.partitionBy("source", "pass").orderBy(draw("pass", "block"), "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(*key, (F.col("pass") * F.col("own") + F.coalesce(F.sum("size").over(order), F.lit(0))).alias("start")).toDF("s", "p", "b", "start")
    at = (F.col("source").eqNullSafe(F.col("s"))) & (F.col("pass") == F.col("p")) & (F.col("block") == F.col("b"))
    inside = Window.partitionBy(*key).orderBy(draw("pass", "row"), "row").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("start") + F.coalesce(F.sum("words").over(inside), F.lit(0))
    return (
        dealt.join(starts, at)
        .where(F.col("start") < F.col("budget"))
        .withColumn("begin", begin)
        .where(F.col("begin") < F.col("budget"))
        .select("doc_id", "source", "words", "pass", "block", (F.col("begin") / F.col("budget")).alias("place"), "row")
    )


def _budgets(sized: DataFrame, target_entropy, most_passes, budget_words, block_words) -> DataFrame:
    """Per source: its words, its budget and how many blocks a pass has."""
    totals = {r.source: r.n for r in sized.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    total = sum(totals.values())
    shares = {s: n / total for s, n in totals.items()}
    weights = weights_at(shares, fit_exponent(shares, target_entropy, most_passes))
    passes = repetitions(shares, weights)
    rows = []
    for source, own in totals.items():
        budget = max(1, round(own * passes[source] if budget_words is None else weights[source] * budget_words))
        rows.append((source, own, budget, (budget - 1) // own, -(-own // block_words)))
    return sized.sparkSession.createDataFrame(rows, "planned string, own long, budget long, last long, blocks long")
