"""Credentials in texts, found with DataFrame functions only.

Three kinds count wherever they stand: assignments to password-like names,
cloud access ids and long hexadecimal strings. Weaker candidates (user names,
base64 secrets, service addresses) mean little alone. An interval join
compares them with the other parts of a credential nearby and reports those
whose complement lies within the same scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epispark.llm.spans import SPANS, joined, number_of
from epispark.llm.storage import stored

SCOPE = 300  # characters between the starts of parts that belong together
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
USER = r"""((?i)user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)"""
SECRET = r"(?<![A-Za-z0-9/+])(?=[A-Za-z/+]{0,39}[0-9])(?=[a-z0-9/+]{0,39}[A-Z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"
ADDRESS = r"(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|ftp|s3)://[^\s\"'<>]+"
KINDS = ["assign", "access", "hex", "user", "secret", "endpoint"]
# The part of a credential that each kind is: an identifier, a secret or an address.
ROLES = ["secret", "identifier", "secret", "identifier", "secret", "address"]
FIRST_WEAK = 3


def _found(text: Column, pattern: str, rank: int, worth: Column, value_length: int = 0) -> Column:
    """The matches of a pattern, each with the length of the text between it
    and the one before. ``value_length`` is the least size of the second
    group; shorter matches still use up their characters."""
    long_enough = lambda match: F.length(F.regexp_extract(match, pattern, 2)) >= value_length if value_length else F.lit(True)
    match = lambda m: F.struct(F.length(m).alias("size"), long_enough(m).alias("kept"))
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), match)
    gaps = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
    return F.when(worth, F.struct(F.lit(rank).alias("rank"), F.arrays_zip(gaps.alias("gap"), matches.alias("match")).alias("parts")))


def _placed(rows: DataFrame) -> DataFrame:
    """(row, span) of every match that counts. Its place is the sum of all
    lengths before it, so a text takes time in proportion to its length."""
    kinds = rows.select("row", F.explode("found").alias("kind"))
    parts = kinds.select("row", "kind.rank", F.posexplode("kind.parts").alias("at", "part")).where("part.match IS NOT NULL")
    size = F.col("part.match.size")
    end = F.sum(F.col("part.gap") + size).over(Window.partitionBy("row", "rank").orderBy("at")).cast("int")
    return parts.select("row", F.struct((end - size).alias("start"), "rank", end.alias("end")).alias("span"), "part.match.kept").where("kept").drop("kept")


def _any(text: Column, *words: str) -> Column:
    found = F.lit(False)
    for word in words:
        found = found | text.contains(word)
    return found


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, strong, linked) for every row of ``docs``: spans of the three
    certain kinds, and of weak candidates with their complement in scope.

    A null text is an empty one. Rows that repeat an id are searched on their
    own. Very long texts are searched whole.
    """
    text, lower = F.col("text"), F.col("lower")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("*", F.lower("text").alias("lower"))
    kinds = [
        _found(text, ASSIGN, 0, _any(lower, "passw", "secret", "token", "apikey", "api_key"), 6),
        _found(text, ACCESS, 1, text.contains("AKIA")),
        _found(text, HEX, 2, text.rlike(HEX)),
        _found(text, USER, 3, _any(lower, "user", "login", "clientid", "client_id", "account"), 3),
        _found(text, SECRET, 4, text.rlike("[A-Za-z0-9/+]{40}")),
        _found(text, ADDRESS, 5, text.contains("://")),
    ]
    rows = stored(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.array_compact(F.array(*kinds)).alias("found")), "secret-parts")
    spans = stored(_placed(rows), "secret-spans")
    strong = spans.where(F.col("span.rank") < FIRST_WEAK).select("row", "span", F.lit(True).alias("strong"))
    linked = _with_complement(spans).select("row", "span", F.lit(False).alias("strong"))
    of = lambda which: F.collect_list(F.when(which, F.col("span")))
    found = strong.union(linked).groupBy("row").agg(of(F.col("strong")).alias("strong"), of(~F.col("strong")).alias("linked"))
    none = F.array().cast(SPANS)
    return rows.select("row", "doc_id").join(found, "row", "left").select("doc_id", *[F.coalesce(c, none).alias(c) for c in ("strong", "linked")])


def _with_complement(spans: DataFrame) -> DataFrame:
    """Weak spans that another part of a credential lies near to.

    Parts are summed up per cell of ``SCOPE`` characters. Within a cell all
    are near; of the cell before only the last part matters and of the cell
    after only the first, so no pairs of parts are listed."""
    role = F.get(F.array(*map(F.lit, ROLES)), F.col("span.rank"))
    parts = spans.select("row", "span", role.alias("role"), F.floor(F.col("span.start") / SCOPE).alias("cell"))
    cells = parts.groupBy("row", "cell", F.col("role").alias("other")).agg(F.min("span.start").alias("first"), F.max("span.start").alias("last"))
    weak = parts.where(F.col("span.rank") >= FIRST_WEAK).withColumn("own", F.col("cell")).withColumn("cell", F.explode(F.array(*(F.col("cell") + k for k in (-1, 0, 1)))))
    start = F.col("span.start")
    near = (F.col("cell") == F.col("own")) | ((F.col("cell") < F.col("own")) & (start - F.col("last") <= SCOPE)) | ((F.col("cell") > F.col("own")) & (F.col("first") - start <= SCOPE))
    met = weak.join(cells, ["row", "cell"]).where(near & (F.col("role") != F.col("other"))).groupBy("row", "span", "role").agg(F.count_distinct("other").alias("others"), F.max((F.col("other") == "secret").cast("int")).alias("secret"))
    # An address needs both other parts, an identifier a secret, a secret either.
    enough = F.when(F.col("role") == "address", F.col("others") == 2).when(F.col("role") == "identifier", F.col("secret") == 1).otherwise(True)
    return met.where(enough).select("row", "span")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the certain kinds, a digest of their spans and
    the list of all spans."""
    found = secret_spans(docs)
    counts = [number_of(F.col("strong"), k).alias(f"n_{KINDS[k]}") for k in range(FIRST_WEAK)]
    digest = F.sha2(joined(F.col("strong"), KINDS), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, joined(F.concat("strong", "linked"), KINDS).alias("spans"))
