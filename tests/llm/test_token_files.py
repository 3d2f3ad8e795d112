"""Token shards: exact round trip, seek table and odd rows."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest
import zstandard

from epispark.llm.seekable import ShardReader, ShardWriter
from epispark.llm.token_files import Encoder, read_token_shards, write_token_shards

TEXTS = [
    "", " ", "a", "two  spaces\n\n and\t tabs ", "end \n", "it's 3rd, isn't it?", "café 東京　x",
    "made up <|endoftext|> marker", "x\x1cy ,\x1c", "word " * 5000, "  no-break    em",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain(tokenizer_file, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids


def test_encoding_by_word_equals_encoding_whole_texts(tokenizer_file):
    for text, content in zip(TEXTS, Encoder(tokenizer_file)(TEXTS)):
        assert np.frombuffer(content, "<u4").tolist() == plain(tokenizer_file, text), repr(text)


def test_words_are_told_apart_wherever_they_stand(tokenizer_file):
    words = ["tree", "l'été,", "$$$.", "3.5", "don't!", "à", "\u3000", "\u2003.", "x\u0085", "\n\n", "\x1c", "東京", "end.\n", "<|endoftext|>"]
    texts = [f"{a}{gap}{b} {a}" for a in words for b in words for gap in ("", " ", "  ", ",")]
    encode = Encoder(tokenizer_file)
    for _ in range(2):  # the second time from memory
        for text, content in zip(texts, encode(texts)):
            assert np.frombuffer(content, "<u4").tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_word_is_encoded_once_whatever_stop_follows(tokenizer_file):
    encode = Encoder(tokenizer_file)
    list(encode([" tree, tree. tree; tree", " tree! tree"]))
    assert sorted(word for words in encode.known for word in words) == [" tree", "!", ",", ".", ";"]


def test_a_reader_finds_single_documents_and_notices_damage():
    out = io.BytesIO()
    writer = ShardWriter(out)
    contents = [np.arange(n, dtype="<u4").tobytes() for n in (0, 1, 5000)]
    for doc_id, content in zip((7, None, 9), contents):
        writer.add(doc_id, content)
    writer.close()
    reader = ShardReader(io.BytesIO(out.getvalue()))
    assert reader.ids == [7, None, 9]
    assert [(i, len(x)) for i, x in reader.find([9])] == [(9, 5000)]
    # Standard readers skip both tables and see the plain contents.
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.getvalue()), read_across_frames=True).read()
    assert whole == b"".join(contents)
    damaged = bytearray(out.getvalue())
    damaged[int(reader.offsets[2]) - 1] ^= 1
    with pytest.raises(Exception):
        ShardReader(io.BytesIO(bytes(damaged))).document(1)


def test_round_trip_through_spark(spark, tokenizer_file):
    rows = [(i * 3, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (500, None, "x"), (501, "same", "x"), (501, "same", "x")]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, path string").repartition(3)
    found = read_token_shards(write_token_shards(docs, tokenizer_file, 2)).collect()
    start = 0
    for row, (doc_id, text, _) in zip(sorted(found, key=lambda r: r.start), sorted(rows, key=lambda r: -1 if r[0] is None else r[0])):
        ids = np.array([*plain(tokenizer_file, text or ""), 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(found) == len(rows)
    assert read_token_shards(write_token_shards(docs.limit(0), tokenizer_file, 2)).count() == 0


def test_stored_order_is_kept(spark, tokenizer_file, tmp_path):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "xxhash64(id) AS place")
    docs.repartitionByRange(5, "place").sortWithinPartitions("place").drop("place").write.parquet(f"{tmp_path}/sorted")
    shards = write_token_shards(spark.read.parquet(f"{tmp_path}/sorted"), tokenizer_file, 2, as_stored=True)
    index = read_token_shards(shards).orderBy("start").collect()
    assert [r.doc_id for r in index] == [r.doc_id for r in docs.orderBy("place").collect()]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(index, index[1:]))
