"""Documents joined by the Jaccard similarity of their word shingles.

Two texts are linked when their shingle sets overlap by a given percentage of
their union. The result is exact and never lists all pairs of a group:

1. texts with equal sets become one class;
2. the shingles of a set are dealt to more parts than may differ between linked
   sets, so these agree in a whole part. Classes that do, and whose sketches
   allow a link, form clusters, and no link leaves a cluster. Unrelated texts do
   not pass both, so clusters do not grow together in a large corpus;
3. each cluster is searched for T-occurrences: short inverted lists are
   merged, long ones only probed for what the short ones leave (DivideSkip).
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark.llm.components import components
from epispark.llm.shingles import mix, shingle_sets
from epispark.llm.storage import stored

PAIRED = 64  # sets with equal signatures up to which each is compared with each
SKETCH = 2048  # bits
CELL = 2_000_000  # shingles searched together in one group
PROBE_COST = 1.0  # of one step of a binary search, against one merge step


def _fingerprint(s: np.ndarray) -> np.uint64:
    return np.sum(mix(s), dtype=np.uint64)


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Per document: set size, a 128-bit fingerprint and a sketch of the set.
    A bit of the sketch is 1 if an odd number of shingles falls on it, so two
    sketches differ in no more bits than their sets in shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, sketch = [], [], [], []
            for s in shingle_sets(batch.column(1).to_pylist(), size):
                sizes.append(len(s))
                first.append(_fingerprint(s))
                second.append(np.bitwise_xor.reduce(mix(s + np.uint64(1))) if len(s) else 0)
                bits = np.bincount((mix(s + np.uint64(3)) % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1
                sketch.append(np.packbits(bits.astype(np.uint8)).tobytes())
            prints = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (first, second)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *prints, pa.array(sketch, pa.binary())], names=["doc_id", "n", "p1", "p2", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n long, p1 long, p2 long, sketch binary")


def size_classes(percent: int) -> tuple[list[int], list[int]]:
    """First set size of each class, and how many shingles at most differ
    between linked sets of a class, or of it and the next. Sets of classes
    further apart cannot link."""
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(100 * starts[-1] // percent + 1)
    differ = [(100 - percent) * (b + c - 2) // (100 + percent) for b, c in zip(starts[1:], starts[2:])]
    return starts, differ


def signatures(s: np.ndarray, percent: int, starts: list[int], differ: list[int]) -> np.ndarray:
    """Hashes of which any two linked sets share one.

    All shingles are dealt to parts by their hash. With more parts than
    shingles that differ, linked sets agree in some part, and in one that is
    not empty if either set has few enough empty parts. Sets with more of them
    add their first shingles, of which two linked sets share one as well.
    """
    own = bisect_right(starts, len(s)) - 1
    spread, value, found, sparse = mix(s + np.uint64(2)), mix(s), [], False
    for k in range(max(0, own - 1), own + 1):
        parts = differ[k] + 3 + differ[k] // 10
        total = np.zeros(parts, np.uint64)
        np.add.at(total, (spread % np.uint64(parts)).astype(np.int64), value)
        filled = total[total != 0]
        sparse |= parts - len(filled) >= parts - differ[k]
        found.append(mix(filled + np.uint64(parts)))
    if sparse:
        found.append(s[: len(s) + 1 + (-percent * len(s) // 100)])
    return np.concatenate(found)


def _lists(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of (signature, set) columns in order: the lists of sets with equal
    signatures. Short ones as (list, set), where equal lists have one number;
    of long ones the neighbours."""
    ends = np.flatnonzero(np.append(rows[0, 1:] != rows[0, :-1], True)[: rows.shape[1]]) + 1
    lengths = np.diff(ends, prepend=0)
    length = np.repeat(lengths, lengths)
    sums = np.concatenate(([0], np.cumsum(mix(rows[1].view(np.uint64)), dtype=np.uint64))).astype(np.uint64)
    number = np.repeat(sums[ends] - sums[ends - lengths], lengths).view(np.int64)
    short = (length > 1) & (length <= PAIRED)
    same = (rows[0, 1:] == rows[0, :-1]) & (length[1:] > PAIRED)
    row = np.stack((rows[1, :-1][same], rows[1, 1:][same]))
    return np.unique(np.stack((number[short], rows[1][short])), axis=1), np.unique(row, axis=1)


def joined_pairs(n: np.ndarray, sketch: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Of the sets of one list: pairs whose sizes and sketches allow a link,
    as few as keep all such sets connected."""
    differ = np.bitwise_count(sketch[:, None] ^ sketch).sum(2, dtype=np.int64)
    fit = (100 + percent) * differ <= (100 - percent) * (n[:, None] + n)
    fit &= 100 * np.minimum(n[:, None], n) >= percent * np.maximum(n[:, None], n)
    label, edges = list(range(len(n))), []
    for a, b in np.argwhere(np.triu(fit, 1)).tolist():
        if label[a] != label[b]:
            label = [label[a] if x == label[b] else x for x in label]
            edges.append((a, b))
    return edges


def _candidates(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) between set fingerprints that keep every two linked sets
    connected: sets with equal signatures whose sizes and sketches allow a
    link. Long lists of equal signatures are families and connected whole.
    There are fewer edges than signatures, however large a group is."""
    starts, differ = size_classes(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                sets = {_fingerprint(s): s for s in shingle_sets(batch.column(0).slice(at, 500).to_pylist(), size) if len(s)}
                if sets:
                    signed = [signatures(s, percent, starts, differ) for s in sets.values()]
                    owner = np.repeat(np.array(list(sets), np.uint64), [len(x) for x in signed])
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (np.concatenate(signed), owner)], names=["signature", "p1"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.empty((2, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                rows = np.concatenate((rows, [c.to_numpy() for c in batch.columns]), axis=1)
                rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))[: rows.shape[1]]]
            # The last list may go on in the next batch.
            done = rows.shape[1] if batch is None or not rows.shape[1] else int(np.argmax(rows[0] == rows[0, -1]))
            for found, sure in zip(_lists(rows[:, :done]), (False, True)):
                yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.array(np.full(found.shape[1], sure))], names=["a", "b", "sure"])
            rows = rows[:, done:]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            # The last list may go on in the next batch.
            held += [] if batch is None else [batch]
            if not sum(x.num_rows for x in held):
                continue
            rows = pa.Table.from_batches(held)
            number, p1, n = (rows.column(k).to_numpy() for k in range(3))
            starts = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
            done = len(number) if batch is None else int(starts[-1])
            held = rows.slice(done).combine_chunks().to_batches()
            sketch = np.frombuffer(b"".join(rows.column(3).slice(0, done).to_pylist()), np.uint64).reshape(-1, SKETCH // 64)
            edges = [(p1[s + a], p1[s + b]) for s, e in zip(starts, np.append(starts[1:], len(number))) if e <= done for a, b in joined_pairs(n[s:e], sketch[s:e], percent)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.array(edges, np.int64).reshape(-1, 2).T], names=["a", "b"])

    signed = docs.select("text").mapInArrow(sign, "signature long, p1 long")
    gathered = signed.repartition("signature").sortWithinPartitions("signature", "p1").mapInArrow(gather, "a long, b long, sure boolean")
    lists = stored(gathered.distinct(), "lists")
    sketches = classes.select(F.col("p1").alias("b"), "n", "sketch")
    short = lists.where("NOT sure").join(sketches, "b").select(F.col("a").alias("list"), "b", "n", "sketch")
    checked = short.repartition("list").sortWithinPartitions("list", "b").mapInArrow(check, "a long, b long")
    return checked.union(lists.where("sure").select("a", "b"))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The component of each distinct shingle set, as the position of one
    member, by a T-occurrence search over inverted lists. A link is found from
    either end, so the sets left at last, all of one component, need no search."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
    term = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    order = np.argsort(term, kind="stable")
    posting = owner[order]
    keys = term[order].astype(np.int64) * n + posting
    del owner, order
    length = np.bincount(term)
    begin = np.cumsum(length) - length
    terms = np.split(term, np.cumsum(sizes)[:-1])
    label, left = np.arange(n), np.ones(n, bool)
    while True:
        largest = np.bincount(label[left], minlength=1).argmax()
        others = left & (label != largest)
        q = int(others.argmax())
        if not others[q]:
            return label
        left[q] = False
        need = -(-percent * sizes[q] // 100)
        lists = terms[q][length[terms[q]] > 1]
        if len(lists) < need:
            continue
        lists = lists[np.argsort(length[lists])]
        skip = int(need / (PROBE_COST * np.log2(length[lists[-1]] + 1) + 1))
        short, long = lists[: len(lists) - skip], lists[len(lists) - skip :]
        spans = length[short]
        at = np.repeat(begin[short] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        shared = np.bincount(posting[at], minlength=n)
        found = np.flatnonzero((shared >= max(1, need - skip)) & (label != label[q]))
        if len(found) and skip:
            probe = long[:, None].astype(np.int64) * n + found
            place = np.minimum(np.searchsorted(keys, probe), len(keys) - 1)
            shared[found] += (keys[place] == probe).sum(0)
        common = shared[found]
        near = found[100 * common >= percent * (sizes[q] + sizes[found] - common)]
        if len(near):
            label[np.isin(label, label[near])] = label[q]


def _cells(members: DataFrame) -> DataFrame:
    """Deal clusters to groups of about ``CELL`` shingles. A small cluster
    lies in one group whole; a large one is cut into blocks and every two
    blocks meet in a group, so no group grows with the cluster."""
    totals = stored(members.groupBy("component").agg(F.sum("n").alias("total")), "clusters")
    groups = max(1, (totals.agg(F.sum("total")).first()[0] or 0) // CELL)
    blocks = F.ceil(F.col("total") / CELL)
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "mine").alias("i"), F.greatest(k, "mine").alias("j")))
    small = F.col("blocks") == 1
    return (
        members.join(totals.withColumn("blocks", blocks), "component")
        .withColumn("mine", mine)
        .select("doc_id", F.when(small, -1 - F.pmod(F.xxhash64("component"), F.lit(groups))).otherwise(F.abs("component")).alias("cell"), F.explode(pairs).alias("pair"))
        .select("doc_id", "cell", "pair.i", "pair.j")
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, the row's
    own included. Texts with fewer than ``size`` words count as one shingle;
    null, empty and blank texts have none and link to nothing. Rows that
    share an id count as one document; a null id stays null unless an equal
    text has one. Shingles are compared by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = stored(_profiles(docs, size), "profiles")
    same_set = ["n", "p1", "p2"]
    usable = "n > 0 AND doc_id IS NOT NULL"
    classes = stored(profiles.where(usable).groupBy(*same_set).agg(F.min("doc_id").alias("class_id"), F.min("sketch").alias("sketch")), "classes")
    clusters = components(_candidates(docs.where("doc_id IS NOT NULL"), classes, size, percent))
    members = clusters.join(classes.select(F.col("p1").alias("node"), "class_id", "n"), "node").groupBy(F.col("class_id").alias("doc_id"), "component").agg(F.max("n").alias("n"))
    cells = _cells(stored(members, "members"))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        # An id with a text in the cluster can have further rows without words.
        sets = list(shingle_sets(part.text.tolist(), size))
        held = [k for k, s in enumerate(sets) if len(s)]
        label = linked([sets[k] for k in held], percent)
        ids = part.doc_id.to_numpy()[held]
        return pd.DataFrame({"a": ids, "b": ids[label]})[label != np.arange(len(ids))]

    links = docs.where("text IS NOT NULL").join(cells, "doc_id").groupBy("cell", "i", "j").applyInPandas(search, "a long, b long")
    joined = components(links).toDF("class_id", "component")
    known = classes.select(*same_set, "class_id").join(joined, "class_id", "left").select(*same_set, F.coalesce("component", "class_id").alias("component_id"))
    return profiles.join(stored(known, "class-components"), same_set, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
