"""Token shards: one Zstandard frame per document, found through a seek table.

A shard is a plain .zst file. Each document is an independent frame holding
its token ids as little-endian unsigned 32-bit integers. A skippable frame
with the document ids follows, then the public "seekable format" table: for
each frame its compressed size, its decompressed size and the low 32 bits of
the XXH64 of its content, little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
import zstandard

IDS_MAGIC = 0x184D2A50
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NO_ID = -(2**63)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class ShardWriter:
    """Appends documents to a binary stream; ``close`` writes the tables."""

    def __init__(self, stream, level: int = 3):
        self.stream = stream
        self.packer = zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []
        self.ids: list[int] = []

    def add(self, doc_id: int | None, content: bytes) -> None:
        frame = self.packer.compress(content)
        self.stream.write(frame)
        self.entries.append((len(frame), len(content), _checksum(content)))
        self.ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        self.stream.write(struct.pack("<II", IDS_MAGIC, len(ids)) + ids)
        table = np.array(self.entries, ENTRY).tobytes()
        self.stream.write(struct.pack("<II", TABLE_MAGIC, len(table) + 9) + table)
        self.stream.write(struct.pack("<IBI", len(self.entries), 0x80, FOOTER_MAGIC))


class ShardReader:
    """Reads single documents of a seekable binary stream."""

    def __init__(self, stream):
        self.stream = stream
        stream.seek(0, 2)
        end = stream.tell()
        count, _, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != FOOTER_MAGIC:
            raise ValueError("not a seekable token shard")
        size = count * ENTRY.itemsize
        self.entries = np.frombuffer(self._at(end - 9 - size, size), ENTRY)
        self.offsets = np.concatenate(([0], np.cumsum(self.entries["packed"], dtype=np.int64)))
        ids = np.frombuffer(self._at(int(self.offsets[-1]) + 8, count * 8), "<i8")
        self.ids = [None if x == NO_ID else int(x) for x in ids]

    def _at(self, offset: int, size: int) -> bytes:
        self.stream.seek(offset)
        return self.stream.read(size)

    def document(self, position: int) -> np.ndarray:
        """Token ids of the document at a position; only its frame is read."""
        packed, size, checksum = self.entries[position].tolist()
        content = zstandard.ZstdDecompressor().decompress(self._at(int(self.offsets[position]), packed), size)
        if len(content) != size or _checksum(content) != checksum:
            raise ValueError(f"document {position} of the shard is damaged")
        return np.frombuffer(content, "<u4")

    def find(self, doc_ids: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
        """The documents with these ids, in shard order."""
        wanted = set(doc_ids)
        for position, doc_id in enumerate(self.ids):
            if doc_id in wanted:
                yield doc_id, self.document(position)
