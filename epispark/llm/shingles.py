"""Word shingles of whole texts as 64-bit hashes, computed on byte arrays.

Words are runs of bytes other than space and tab to carriage return; A-Z are
lower-cased. Each word hashes as a polynomial over a table of random values,
so one running sum serves all words of a buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE = 1 << 16  # bytes hashed at once; bounds the working memory
_ODD = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.random.default_rng(20240607).integers(1, 2**63, 256).astype(np.uint64)
_VALUE[65:91] = _VALUE[97:123]
_powers: dict[str, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(str(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, PIECE + 1), base % 2**64, np.uint64)
        steps[0] = 1
        have = _powers[str(base)] = np.cumprod(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_piece(piece: np.ndarray) -> np.ndarray:
    gap = np.concatenate(([True], _SPACE[piece], [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(_VALUE[piece] * _power(_ODD, len(piece)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(pow(_ODD, -1, 2**64), len(piece) + 1)[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a text, in order."""
    data, found, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and not _SPACE[data[end]]:  # a word is never cut
            end += 1
        found.append(_hash_piece(data[at:end]))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of ``size`` words; a shorter text is one
    shingle, a text without words has none."""
    if not len(words):
        return words
    width = min(size, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(_ODD) + words[k : len(words) - width + 1 + k]
    out = np.sort(mix(out))
    return out[np.concatenate(([True], out[1:] != out[:-1]))]


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The shingle set of each text. Short texts are hashed together, since a
    call on a handful of words costs as much as one on a megabyte."""
    group: list[bytes] = []
    held = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if held + len(data) > PIECE and group:
            yield from _sets(group, size)
            group, held = [], 0
        group.append(data)
        held += len(data) + 1
    yield from _sets(group, size)


def _sets(group: list[bytes], size: int) -> Iterator[np.ndarray]:
    if len(group) == 1:
        yield shingle_set(word_hashes(group[0]), size)
        return
    data = np.frombuffer(b" ".join(group), np.uint8)
    if not len(data):
        yield from (np.empty(0, np.uint64) for _ in group)
        return
    gap = np.concatenate(([True], _SPACE[data]))
    begins = np.flatnonzero(gap[:-1] & ~gap[1:])
    words = _hash_piece(data)
    cuts = np.searchsorted(begins, np.cumsum([0, *(len(x) + 1 for x in group)]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield shingle_set(words[a:b], size)
