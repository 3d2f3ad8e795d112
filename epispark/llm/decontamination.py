"""Benchmark passages inside documents, found with DataFrame functions only.

Texts are compared as hashes of five consecutive words, lower-cased and
without punctuation. A window of a document is as long as the benchmark item
it is held against and shares a shingle with it in the same place. Both get a
64-bit SimHash; pairs whose fingerprints differ in too many bits are dropped,
and the similarity of the others is computed exactly from the shingles. Items
of fewer than five words are looked up whole, word for word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epispark.llm.storage import stored

WORDS = 5
RADIUS = 28  # at a similarity of 0.6 some 15 of 64 bits differ, more than 28 in one of 20,000 pairs
SIMILARITY = 0.6
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
BROADCAST_SHINGLES = 2_000_000  # of benchmark shingles held by each executor at once


def _words() -> Column:
    """Runs of letters and digits; each character of a script without spaces
    is a word."""
    return F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(rf"[\p{{L}}\p{{N}}&&[^{UNSPACED}]]+|[\p{{L}}\p{{M}}\p{{N}}&&[{UNSPACED}]]"), F.lit(0))


def number_of_words() -> Column:
    """Words in the ``text`` column, as they are compared here."""
    return F.size(_words())


def _with_shingles(df: DataFrame, *keep: str, size: int = WORDS) -> DataFrame:
    """``keep`` columns and the hashes of all runs of ``size`` words."""
    hashed = F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, size))))
    whole = F.greatest(F.size("words") - (size - 1), F.lit(0))
    return df.select(*keep, _words().alias("words")).select(*keep, F.slice(hashed, F.lit(1), whole).alias("shingles"))


def _short_items(docs: DataFrame, benchmark: DataFrame) -> list[DataFrame]:
    """Where documents hold items of fewer than ``WORDS`` words, one table for
    each length that the benchmark has."""
    words = benchmark.select("item_id", _words().alias("words")).where(F.size("words").between(1, WORDS - 1))
    # A missing word leaves the hash as it is, so it equals that of a run.
    whole = F.xxhash64(*(F.get("words", F.lit(k)) for k in range(WORDS - 1)))
    items = stored(words.select("item_id", F.size("words").alias("size"), whole.alias("shingle")).distinct(), "short-items")
    return [
        _with_shingles(docs, "doc_id", size=r["size"])
        .select("doc_id", F.posexplode_outer("shingles").alias("first_word", "shingle"))
        .join(items.where(F.col("size") == r["size"]), "shingle")
        .groupBy("doc_id", "item_id")
        .agg(F.min("first_word").alias("first_word"), F.lit(1.0).alias("similarity"))
        for r in items.select("size").distinct().collect()
    ]


def simhash(shingles: Column) -> Column:
    """64 bits, each the majority of that bit over all shingles; a shingle
    weighs as much as it occurs."""
    set_bits = lambda b: F.size(F.filter(shingles, lambda s: F.expr("1L").bitwiseAND(F.call_function("shiftright", s, b)) == 1))
    bit = lambda b: F.when(set_bits(b) * 2 > F.size(shingles), F.call_function("shiftleft", F.expr("1L"), b)).otherwise(F.expr("0L"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.expr("0L"), lambda found, b: found.bitwiseOR(bit(b)))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared occurrences of shingles over all occurrences (Jaccard with
    counts as weights)."""
    times = lambda side, s: F.size(F.filter(side, lambda x: x == s))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, s: n + F.least(times(a, s), times(b, s)))
    return shared / (F.size(a) + F.size(b) - shared)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """(doc_id, item_id, first_word, similarity) for each document and each
    benchmark item it holds a passage of; the best window counts.

    The windows are those that hold a shingle of an item in its place, one
    for each run of shared shingles, and are compared with that item only.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. Null and
    empty texts hold nothing. Items of fewer than five words count only word
    for word, with similarity 1, and are found in ordinary prose as well.
    Repeated rows report once.
    """
    whole = _with_shingles(benchmark.select("item_id", "text"), "item_id").where(F.size("shingles") > 0).distinct()
    items = stored(whole.withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    places = items.select("item", "shingles", F.posexplode("shingles").alias("offset", "shingle")).select(
        "shingle", "offset", F.size("shingles").alias("length"), F.get("shingles", F.col("offset") - 1).alias("previous"), "item"
    )
    groups = 1 + places.count() // BROADCAST_SHINGLES
    places = places.groupBy("shingle", "offset", "length", "previous").agg(F.collect_set("item").alias("items"))
    texts = _with_shingles(docs, "doc_id")
    # The outer form keeps Spark from adding a filter on the array's size, which
    # would split every text again for each of its words.
    exploded = texts.select("doc_id", "shingles", F.posexplode_outer("shingles").alias("at", "shingle"))
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    starts_run = ~F.get("shingles", F.col("at") - 1).eqNullSafe(F.col("previous")) | (F.col("offset") == 0)
    found = [
        exploded.join(F.broadcast(places.where(F.pmod("shingle", F.lit(groups)) == g)), "shingle")
        .where(starts_run)
        .select("doc_id", start.alias("first_word"), F.slice("shingles", start + 1, F.col("length")).alias("window"), "items")
        for g in range(groups)
    ]
    one_each = reduce(DataFrame.union, found).groupBy("doc_id", "first_word", "window")
    windows = stored(one_each.agg(F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")), "windows")
    ours = windows.select("*", simhash(F.col("window")).alias("ours")).select("doc_id", "first_word", "window", "ours", F.explode("items").alias("item"))
    theirs = items.select("item", "item_id", "shingles", simhash(F.col("shingles")).alias("theirs"))
    near = ours.join(theirs, "item").where(F.bit_count(F.col("ours").bitwiseXOR(F.col("theirs"))) <= radius)
    best = (
        near.withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("window")))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.min_by("first_word", F.struct(-F.col("similarity"), "first_word")).alias("first_word"), F.max("similarity").alias("similarity"))
    )
    return reduce(DataFrame.union, _short_items(docs, benchmark), best)
