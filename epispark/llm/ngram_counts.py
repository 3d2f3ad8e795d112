"""Hashed word n-grams of whole texts, counted on arrays.

Words are runs of ASCII letters and digits and of characters beyond ASCII; A-Z
are lower-cased. A feature is a run of one to three words joined by a space;
its bucket is the CRC-32 of its bytes modulo the number of buckets. The
checksum of a joined text follows from those of its parts, so each byte is
read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LONGEST = 3  # words in a feature
PIECE = 1 << 18  # bytes hashed at once; bounds the working memory

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _byte_table() -> np.ndarray:
    rest = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        rest = np.where(rest & 1, rest >> 1 ^ np.uint32(0xEDB88320), rest >> 1)
    return rest


_BYTE = _byte_table()


def _through(shift: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Apply a linear map of checksums, given as a table per byte of them."""
    return shift[0][sums & 255] ^ shift[1][sums >> 8 & 255] ^ shift[2][sums >> 16 & 255] ^ shift[3][sums >> 24]


def _shifts() -> list[np.ndarray]:
    """The maps that append 1, 2, 4, 8 ... zero bytes to what was summed."""
    unit = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    maps = [_BYTE[unit & 255] ^ unit >> 8]
    while len(maps) < 32:
        maps.append(_through(maps[-1], maps[-1]))
    return maps


_SHIFTS = _shifts()


def _joined(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts in a row, from their own and the second's length."""
    first, bit = first.copy(), 0
    while (second_length >> bit).any():
        on = np.flatnonzero(second_length >> bit & 1)
        first[on] = _through(_SHIFTS[bit], first[on])
        bit += 1
    return first ^ second


def _word_sums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each word, a byte of all words at a time. Halves of long
    words are summed on their own and joined."""
    if len(lengths) and lengths.max() > 64:
        long = np.flatnonzero(lengths > 64)
        half = lengths[long] // 2
        sums = np.zeros(len(lengths), np.uint32)
        short = np.flatnonzero(lengths <= 64)
        sums[short] = _word_sums(data, starts[short], lengths[short])
        parts = _word_sums(data, np.concatenate((starts[long], starts[long] + half)), np.concatenate((half, lengths[long] - half)))
        sums[long] = _joined(parts[: len(long)], parts[len(long) :], lengths[long] - half)
        return sums
    order = np.argsort(-lengths, kind="stable")
    at, left = starts[order], np.searchsorted(-lengths[order], -np.arange(1, 65), side="right")
    sums = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for k, n in enumerate(left[: lengths.max(initial=0)]):
        sums[:n] = _BYTE[(sums[:n] ^ data[at[:n] + k]) & 255] ^ sums[:n] >> 8
    out = np.empty_like(sums)
    out[order] = ~sums
    return out


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lower-cased bytes of about ``PIECE`` with the text that each belongs
    to. A longer text is cut between words; the last words before a cut come
    again, marked by a negative text number (-1 - text), to start features."""
    held: list[tuple[bytes, int]] = []
    size = 0

    def flush() -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(part for part, _ in held), np.uint8)
        return _LOWER[data], np.repeat([owner for _, owner in held], [len(part) for part, _ in held])

    for k, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass") + b" "
        at = 0
        while at < len(data):
            end = min(at + PIECE, len(data))
            while end < len(data) and _IN_WORD[_LOWER[data[end - 1]]]:
                end += 1
            if at:
                held.append((_last_words(data, at), -1 - k))
            held.append((data[at:end], k))
            size, at = size + end - at, end
            if size >= PIECE:
                yield flush()
                held, size = [], 0
    if held:
        yield flush()


def _last_words(data: bytes, end: int) -> bytes:
    """The text before ``end`` that holds the last words a feature can span."""
    at, words = end, 0
    while at > 0 and words < LONGEST - 1:
        while at > 0 and not _IN_WORD[_LOWER[data[at - 1]]]:
            at -= 1
        while at > 0 and _IN_WORD[_LOWER[data[at - 1]]]:
            at -= 1
        words += 1
    return data[at:end]


def feature_buckets(texts: list[str | None], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of (text number, words in the feature, bucket), one entry per
    occurrence of a feature."""
    for data, owner in _pieces(texts):
        inside = np.concatenate(([False], _IN_WORD[data], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        text = owner[starts]
        sums = _word_sums(data, starts, lengths)
        own = np.where(text < 0, -1 - text, text)
        spaced = _joined(np.full(len(sums), 0xE96CCF45, np.uint32), sums, lengths)  # the CRC-32 of a space, then the word
        run = sums
        for words in range(1, LONGEST + 1):
            if words > 1:
                run = _joined(run[:-1], spaced[words - 1 :], lengths[words - 1 :] + 1)
            if not len(run):
                break
            last = text[words - 1 :]
            counts = (last >= 0) & (own[: len(run)] == last)  # repeated words only start features
            yield last[counts], np.full(counts.sum(), words), (run[counts] % np.uint32(buckets)).astype(np.int64)
