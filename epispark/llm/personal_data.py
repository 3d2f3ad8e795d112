"""Personal data in texts: exact patterns plus weakly supervised candidates.

E-mail and IP addresses, card and phone numbers are found by strict patterns.
Looser candidates are names after an introduction, street addresses, masked
e-mail addresses and other numbers, among them matches of the strict patterns
that fail their check. Four labelers vote on every span, strict or loose, and
may abstain: the form, a gazetteer, the words before and other spans close by.
Expectation-maximisation estimates from all votes how reliable each labeler is.
A logistic classifier trained on the resulting probabilities, which also sees a
span's kind, length and share of digits, accepts or rejects each candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.llm.spans import joined, number_of
from epispark.llm.storage import stored

KINDS = ["email", "ip", "card", "phone", "masked_email", "number", "name", "address"]
STRICT = 4
MASKED, NUMBER, NAME, ADDRESS = range(STRICT, len(KINDS))
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MASKED = re.compile(r"(?<!\S)[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,64}(?: ?(?:[(\[]dot[)\]]|\.) ?[\w-]{1,64}){1,4}", re.I)
_NUMBER = re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{2,3}[ .-][0-9]{4}(?![\w-])")
_NAME = re.compile(
    r"\b(?:[Mm]y name is|[Nn]ame:|[Ii]ch heiße|[Jj]e m'appelle|[Mm]e llamo|Mrs?\.?|Ms\.?|Dr\.?|Herrn?|Frau|Mme|Monsieur|Madame|Señora?)"
    r" ([^\W\d_a-z][\w'-]{1,30}(?: [^\W\d_a-z][\w'-]{1,30}){0,2})"
)
_HOUSE_FIRST = re.compile(
    r"[0-9](?<!\w[0-9])[0-9]{0,4},? (?:(?:[A-Z][\w'-]{1,30} ){1,3}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Square)\b"
    r"|(?:rue|avenue|boulevard|place|quai) (?:de |du |des |la |l'){0,2}[^\W\d_a-z][\w-]{1,30})"
)
_HOUSE_LAST = re.compile(r"\b(?:[^\W\d_a-z]\w{0,30}(?:straße|strasse|gasse|platz)|(?:Calle|Plaza|Avenida) (?:de |del |la ){0,2}[^\W\d_a-z]\w{1,30}),? [0-9]{1,4}\b")
# Top-level domains, common given names and number blocks that are never given out.
DOMAINS = {"com", "org", "net", "edu", "gov", "de", "fr", "es", "it", "uk", "eu"}
GIVEN_NAMES = set(
    "Alice Ana Andreas Anna Antonio Camille Carlos Carmen Charles Claire David Elizabeth Emma Francisco Hans Isabel James Jean Jennifer John José Juan Julia Julie "
    "Karl Klaus Laura Louis Lucía Luis Léa Manuel Maria Marie Mary María Michael Michel Nicolas Paul Peter Petra Pierre Robert Sabine Sarah Sophie Stefan Susan Thomas William".split()
)
UNUSED = ("000", "666", "9")
PRIVATE = ("0.", "10.", "127.", "192.168.", "255.")
FOR = re.compile(r"\b(?:call|phone|tel|telefon|mobile|fax|ssn|social|card|contact|mail|e-?mail|reach|contacto|appel|address|live|name|from)\b", re.I)
AGAINST = re.compile(r"\b(?:price|order|version|isbn|page|item|part|invoice|ticket|chapter|total)\b", re.I)
BEFORE = 40
NEARBY = 200  # characters between spans that support each other
# What is known of a span, packed into one number: its kind, four votes (0 no,
# 1 yes, 2 abstains), its length and its share of digits in steps.
SIZES = (len(KINDS), 3, 3, 3, 3, 4, 3)


def _luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def pattern_matches(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(start, rank, end) of the four exact kinds, and of matches that fail
    their kind's check. These still use up their characters."""
    found, failed, end, at = [], [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        good = all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))
        (found if good else failed).append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = [int(c) for c in m[0] if c not in " -"]
        (found if len(digits) <= 19 and _luhn(digits) else failed).append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            (found if 10 <= sum(map(str.isdecimal, m[0])) <= 15 else failed).append((m.start(), 3, m.end()))
    return sorted(found), failed


def loose_spans(text: str, exact: list[tuple[int, int, int]], failed: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates that overlap neither exact spans nor one another; of two
    that overlap, the one that starts first stays, or else the longer one."""
    found = [(a, NUMBER, b) for a, _, b in failed] + [(m.start(), NUMBER, m.end()) for m in _NUMBER.finditer(text)]
    if "at)" in text.lower() or "at]" in text.lower():
        found += [(m.start(), MASKED, m.end()) for m in _MASKED.finditer(text)]
    found += [(m.start(1), NAME, m.end(1)) for m in _NAME.finditer(text)]
    found += [(m.start(), ADDRESS, m.end()) for p in (_HOUSE_FIRST, _HOUSE_LAST) for m in p.finditer(text)]
    free, end, k, taken = [], 0, 0, 0
    for a, rank, b in sorted(found, key=lambda s: (s[0], -s[2], s[1])):
        while k < len(exact) and exact[k][0] < b:
            taken, k = max(taken, exact[k][2]), k + 1
        if a >= end and a >= taken:
            free.append((a, rank, b))
            end = b
    return free


def _form(span: str, rank: int, failed: bool) -> int:
    if rank == MASKED:
        return 1 if "dot" in span.lower() or "." in span else 2
    if rank == NUMBER:
        return int(not failed and (span[0] == "(" or len(set(re.findall(r"[ .-]", span))) == 1))
    return 1 if rank != NAME or " " in span else 2


def _listed(span: str, rank: int) -> int:
    if KINDS[rank] in ("email", "masked_email"):
        return int(re.split(r"[^\w]+", span.lower())[-1] in DOMAINS)
    if KINDS[rank] == "ip":
        return 0 if span.startswith(PRIVATE) else 2
    if KINDS[rank] == "card":
        return int(span[0] in "3456")  # first digits of card issuers
    if rank == NUMBER:
        return 0 if span.strip("(").startswith(UNUSED) else 2
    return 1 if rank == NAME and span.split(" ")[0] in GIVEN_NAMES else 2


def describe(text: str, exact: list[tuple[int, int, int]], failed: list[tuple[int, int, int]], loose: list[tuple[int, int, int]]) -> dict[tuple[int, int, int], int]:
    """Each span's votes and features as one number."""
    spans, wrong, known = sorted(exact + loose), {(a, b) for a, _, b in failed}, {}
    for k, (a, rank, b) in enumerate(spans):
        span, before = text[a:b], text[max(0, a - BEFORE) : a]
        context = 0 if AGAINST.search(before) else 1 if FOR.search(before) else 2
        near = k and a - spans[k - 1][2] < NEARBY or k + 1 < len(spans) and spans[k + 1][0] - b < NEARBY
        digits = sum(map(str.isdecimal, span)) / len(span)
        seen = (rank, _form(span, rank, (a, b) in wrong), _listed(span, rank), context, 1 if near else 2, min(3, len(span) // 10), int(digits * 2))
        known[a, rank, b] = int(np.ravel_multi_index(seen, SIZES))
    return known


def estimate_votes(votes: np.ndarray, kinds: np.ndarray, n: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reliability of each labeler and each row's probability of being true.

    ``votes`` has a row for each pattern that occurs ``n`` times. Returns how
    often a labeler says yes to true spans, how often to false ones, and the
    probabilities. Every kind has its own share of true spans; the labelers
    are as reliable in one kind as in another.
    """
    labelers = votes.shape[1]
    yes, no, prior = np.full(labelers, 0.8), np.full(labelers, 0.2), np.full(kinds.max() + 1, 0.5)
    total = np.bincount(kinds, n)
    for _ in range(rounds):
        like = lambda rate: np.where(votes == 2, 1.0, np.where(votes == 1, rate, 1 - rate)).prod(1)
        true = prior[kinds] * like(yes)
        share = true / (true + (1 - prior[kinds]) * like(no))
        prior = np.clip((np.bincount(kinds, n * share) + 1) / (total + 2), 0.05, 0.95)
        for k in range(labelers):
            cast = n * (votes[:, k] != 2)
            yes[k] = (cast @ (share * (votes[:, k] == 1)) + 4) / (cast @ share + 5)
            no[k] = (cast @ ((1 - share) * (votes[:, k] == 1)) + 1) / (cast @ (1 - share) + 5)
    return yes, no, share


def fit_votes(counts: dict[int, int]) -> set[int]:
    """The patterns to accept, from how often each occurs. The classifier is
    fitted to the estimated probabilities; every kind weighs the same, so that
    the many exact spans do not decide over the loose ones."""
    if not counts:
        return set()
    patterns = np.array(sorted(counts))
    n = np.array([counts[p] for p in patterns.tolist()], float)
    kinds, *votes, length, digits = np.unravel_index(patterns, SIZES)
    votes = np.column_stack(votes)
    _, _, share = estimate_votes(votes, kinds, n)
    one_of = lambda values, size: np.eye(size)[values]
    x = np.column_stack([votes == 1, votes == 0, one_of(kinds, SIZES[0]), one_of(length, SIZES[-2]), one_of(digits, SIZES[-1])]).astype(float)
    weight = n / np.bincount(kinds, n)[kinds]
    weight /= weight.sum()
    w = np.zeros(x.shape[1])
    for _ in range(2000):
        w += x.T @ (weight * (share - 1 / (1 + np.exp(-x @ w)))) - 1e-3 * w
    return set(patterns[x @ w > 0].tolist())


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, strict, accepted) for every row of ``docs``: spans of the
    exact kinds and of accepted candidates that do not overlap them.

    A null text is an empty one; repeated rows are searched on their own.
    """
    seen = pa.struct([(name, pa.int32()) for name in ("start", "rank", "end", "votes")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, loose = [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                exact, failed = pattern_matches(text)
                known = describe(text, exact, failed, loose_spans(text, exact, failed))
                every = [dict(zip(("start", "rank", "end", "votes"), (*s, v))) for s, v in known.items()]
                strict.append([s for s in every if s["rank"] < STRICT])
                loose.append([s for s in every if s["rank"] >= STRICT])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(strict, pa.list_(seen)), pa.array(loose, pa.list_(seen))], names=["doc_id", "strict", "loose"])

    span = "array<struct<start:int,rank:int,end:int,votes:int>>"
    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, strict {span}, loose {span}"), "personal-spans")
    counts = dict(rows.select(F.explode(F.concat("strict.votes", "loose.votes")).alias("votes")).groupBy("votes").count().collect())
    accepted = F.split(F.lit(",".join(map(str, sorted(fit_votes(counts))))), ",").try_cast("array<int>")
    good = F.filter("loose", lambda s: F.array_contains(accepted, s["votes"]))
    bare = lambda spans: F.transform(spans, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "rank", "end"))))
    return rows.select("doc_id", bare("strict").alias("strict"), bare(good).alias("accepted"))


def personal_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the exact kinds, a digest of their spans and
    the list of all spans."""
    found = personal_spans(docs)
    counts = [number_of(F.col("strict"), k).alias(f"n_{KINDS[k]}") for k in range(STRICT)]
    digest = F.sha2(joined(F.col("strict"), KINDS), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, joined(F.concat("strict", "accepted"), KINDS).alias("spans"))
