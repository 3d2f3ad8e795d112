"""Token-id output: documents encoded once, stored in seekable shards."""

from __future__ import annotations

import os
import string
import threading
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark.llm.seekable import ShardReader, ShardWriter
from epispark.llm.storage import stored
from epispark.session import work_location

_WORDS_KEPT = 400_000  # encoded words a worker remembers, some 80 MB; only speed depends on it
_LONGEST_KEPT = 64  # characters of a word worth remembering
_IDLE_SECONDS = 3.0  # after which a worker forgets them, as it outlives the job
SHARD_LIST = "token-shards"  # the stored table that names the shards
_SHARDS = "path string, place string, first_id long, n_docs long, n_tokens long"
_KINDS = np.zeros(256, np.uint8)  # of bytes: white space, stops, letters, others
for _kind, _bytes in enumerate((b"\t\n\v\f\r ", b".,;:!?", string.ascii_letters.encode()), 1):
    _KINDS[list(_bytes)] = _kind
_encoders: dict[str, "Encoder"] = {}


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where a word ends and another begins.

    A byte-level split never joins a word to white space after it, nor a letter
    to a full stop or comma after it, so the parts between encode alone. Only
    ASCII counts, and only where the character before cannot be white space; a
    place that is left out just makes a longer word.
    """
    kind = _KINDS[content]
    white, stop, letter = (kind == k for k in (1, 2, 3))
    at = np.flatnonzero((white[1:] & ~white[:-1]) | (stop[1:] & letter[:-1])) + 1
    # The last two bytes of all white space outside ASCII.
    last, second = content[at - 1], content[np.maximum(at - 2, 0)]
    return at[(last < 0x80) | ~np.isin(second, (0xC2, 0x9A, 0x80, 0x81))]


class Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a token has a character for each byte
        self.n_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.timer: threading.Timer | None = None
        self._forget()

    def _forget(self) -> None:
        self.known = {}, {}  # words met in several calls, and those met in one

    def _start_timer(self) -> None:
        if self.timer:
            self.timer.cancel()
        self.timer = threading.Timer(_IDLE_SECONDS, self._forget)
        self.timer.daemon = True
        self.timer.start()

    def _encode_each(self, words: list[str]) -> list[bytes]:
        done = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in done]

    def _encode_joined(self, words: list[str]) -> list[bytes]:
        """The ids of words that start with a space and end without one. They
        are encoded as one text, which takes half the time, and told apart by
        the bytes that their tokens stand for."""
        ids = self._encode_each(["".join(words)])[0]
        reached = np.cumsum(self.n_bytes[np.frombuffer(ids, "<u4")])
        ends = np.cumsum([len(x.encode()) for x in words])
        last = np.searchsorted(reached, ends)
        if last[-1] != len(reached) - 1 or (reached[last] != ends).any():
            return self._encode_each(words)  # the tokenizer changes texts before it splits them
        stops = ((last + 1) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, from memory where they are known."""
        common, recent = self.known  # the timer may put empty ones in their place
        found = {}
        new = []
        for x in words:
            ids = common.get(x)
            if ids is None:
                ids = recent.pop(x, None)
                if ids is None:
                    new.append(x)
                else:
                    common[x] = ids
            found[x] = ids
        if len(common) + len(recent) + len(new) > _WORDS_KEPT:  # most words met once never come again
            recent.clear()
            if len(common) + len(new) > _WORDS_KEPT:
                common.clear()
        joined = [x for x in new if x[0] == " " and not x[-1].isspace()]
        others = [x for x in new if x[0] != " " or x[-1].isspace()]
        for part, encode in ((joined, self._encode_joined), (others, self._encode_each)):
            if part:
                encoded = dict(zip(part, encode(part)))
                found.update(encoded)
                recent.update((x, ids) for x, ids in encoded.items() if len(x) <= _LONGEST_KEPT)
        self._start_timer()
        return list(found.values())

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        encoded = [t.encode() for t in texts]
        content = np.frombuffer(b"".join(encoded), np.uint8)
        ends = np.cumsum([len(t) for t in encoded], dtype=np.int64)
        starts = _word_starts(content)
        for k, text in enumerate(texts):
            if any(s in text for s in self.special):  # encoded whole
                starts = starts[(starts <= ends[k] - len(encoded[k])) | (starts >= ends[k])]
        bounds = np.sort(np.concatenate(([0], starts, ends)))
        bounds = bounds[np.diff(bounds, prepend=-1) > 0]
        words = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(content)])
        words = words.dictionary_encode()
        which = words.indices.to_numpy()
        ids = self._encode(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        # The ids of all words in their order: runs of the distinct words' ids.
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        lengths = sizes[which]
        after = np.concatenate(([0], np.cumsum(lengths)))
        shift = (np.cumsum(sizes) - sizes)[which] - after[:-1]
        joined = np.frombuffer(b"".join(ids), "<u4")[np.repeat(shift, lengths) + np.arange(after[-1])]
        start = 0
        for end in after[np.searchsorted(bounds, ends)].tolist():
            yield joined[start:end].tobytes()
            start = end


def encoder(tokenizer_file: str) -> Encoder:
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = Encoder(tokenizer_file)
    return _encoders[tokenizer_file]


def write_token_shards(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None, as_stored: bool = False) -> DataFrame:
    """Encode every whole text and write seekable shards in ascending doc_id.

    ``docs`` needs doc_id and text. A null text is an empty one and still gets
    its ``end_id``; a null doc_id sorts first; rows that repeat an id are
    stored once each. With ``as_stored``, documents keep the order in which
    they stand in the files that ``docs`` was read from, without a shuffle.

    Returns the stored list of shards (path, place, first_id, n_docs,
    n_tokens). A task that runs twice writes its files twice, of which only
    the listed ones count.
    """
    folder = folder or work_location(docs.sparkSession, "tokens", fresh=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        writer, shard = None, {}

        def finished() -> Iterator[pa.RecordBatch]:
            if writer is not None:
                writer.close()
                out.close()
                yield pa.RecordBatch.from_pylist([shard | {"n_docs": len(writer.ids)}], schema=listed)

        for batch in batches:
            ids, texts, places = (c.to_pylist() for c in batch.columns)
            for at in range(0, len(ids), 500):
                part = slice(at, at + 500)
                for doc_id, place, content in zip(ids[part], places[part], encode([t or "" for t in texts[part]])):
                    if writer is None or place != shard["place"]:
                        yield from finished()
                        store.create_dir(root, recursive=True)
                        path = f"{root}/{uuid.uuid4().hex}.tokens.zst"
                        out = store.open_output_stream(path, compression=None)
                        writer, shard = ShardWriter(out), {"path": path, "place": place, "first_id": doc_id, "n_tokens": 0}
                    writer.add(doc_id, content + end)
                    shard["n_tokens"] += len(content) // 4 + 1
        yield from finished()

    listed = pa.schema([("path", pa.string()), ("place", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
    # Files are named in the order of their parts; a large one is read in blocks.
    place = F.concat(F.input_file_name(), F.lpad(F.input_file_block_start().cast("string"), 20, "0")) if as_stored else F.lit("")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), place.alias("place"))
    if not as_stored:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(rows.mapInArrow(write, _SHARDS).withColumn("folder", F.lit(folder)), SHARD_LIST)


def read_token_shards(shards: DataFrame) -> DataFrame:
    """One row per stored document, read back from its shard: doc_id, start
    (ids of all documents before it), n_tokens and the crc32 of its ids."""
    before = Window.orderBy("place", "first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                store, _ = fs.FileSystem.from_uri(shard["folder"])
                with store.open_input_file(shard["path"]) as stream:
                    reader, start, rows = ShardReader(stream), shard["start"], []
                    for position, doc_id in enumerate(reader.ids):
                        ids = reader.document(position)
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    spread = placed.repartition(max(1, shards.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
