"""Token ids of a corpus in compressed shard files with random access to single documents.

A shard file holds one zstandard frame per document, in ascending key order.  All frames share a dictionary trained
on serialized id arrays, which is what makes short documents small.  After the frames come the document keys, frame
offsets and id counts, then a footer with the dictionary's SHA-256, so that one document can be read with two range
reads and a reader notices a wrong dictionary.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.batches import (LOWER, SPACE, byte_class, flat_bytes, per_value, pieces, read_table, runs,
                                    text_slices)
from sparkfolio.session import run_folder

MAGIC = b"TOKSHRD1"
FOOTER = "<QQ32s8s"  # documents, start of the index, dictionary hash, magic
END_ID = 1
#: Words that a worker remembers with their ids; the older half goes when full.
REMEMBERED_WORDS = 100_000
#: Marks that always start a new token after a letter.
MARKS = np.isin(np.arange(256), np.frombuffer(b",.!?;:#$%&*", np.uint8))
LETTERS = byte_class((65, 90), (97, 122))


class WordEncoder:
    """Encodes whole texts, asking the tokenizer once for each distinct word.

    Only for tokenizers that drop white space, lower their input's case and never join marks with letters: the ids
    of a text are then those of its words and marks in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.new: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def _words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, as bytes of unsigned 32-bit integers."""
        if len(self.new) > REMEMBERED_WORDS:
            self.old, self.new = self.new, {}
        out = list(map(self.new.get, words))
        ask = [i for i, known in enumerate(out) if known is None]
        unknown = []
        for i in ask:
            known = self.old.get(words[i])
            if known is None:
                unknown.append(i)
            else:
                out[i] = self.new[words[i]] = known
        for k in range(0, len(unknown), 10_000):
            part = unknown[k:k + 10_000]
            found = self.tokenizer.encode_batch_fast([words[i].decode() for i in part], add_special_tokens=False)
            for i, each in zip(part, found):
                out[i] = self.new[words[i]] = array("I", each.ids).tobytes()
        return out

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids with ``END_ID`` after each text, and the border of each text in them."""
        data, bounds = flat_bytes(column)
        solid = ~SPACE[data]
        starts, ends = runs(solid, bounds)
        if b"<|" not in data.tobytes():  # else it may hold the name of a special token, which must stay whole
            split = np.flatnonzero(LETTERS[data[:-1]] & MARKS[data[1:]]) + 1
            split = split[~np.isin(split, bounds)]
            starts, ends = np.sort(np.concatenate((starts, split))), np.sort(np.concatenate((ends, split)))
            data = LOWER[data]
        borders = per_value(starts, bounds)
        coded = pieces(data, starts, ends, solid).dictionary_encode()
        known = self._words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        pool = np.frombuffer(b"".join(known), np.uint32)
        first, word = np.cumsum(size) - size, coded.indices.to_numpy()
        n = size[word]
        to = np.cumsum(n) - n
        ids = pool[np.arange(int(n.sum())) + np.repeat(first[word] - to, n)]
        cut = np.concatenate((to, [len(ids)]))[borders]
        return np.insert(ids, cut[1:], np.uint32(END_ID)), cut + np.arange(len(cut))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, so that known words outlive a task."""
    return WordEncoder(path)


def train_dictionary(docs: DataFrame, tokenizer: str, sample_rows: int = 1000, size: int = 64 << 10) -> bytes:
    """A zstandard dictionary from the ids of ``sample_rows`` texts at most, of which the first 4,000 characters count.

    It is empty only if the texts are too few or too short to train on.
    """
    share = min(1.0, 4 * sample_rows / max(docs.count(), 1))
    rows = (docs.select(F.substring("text", 1, 4000).alias("text")).where(F.length("text") > 0)
            .sample(share, seed=11).limit(sample_rows).toArrow().column(0).combine_chunks())
    if not len(rows):
        return b""
    ids, cut = encoder(tokenizer).encode(rows)
    try:
        return zstandard.train_dictionary(size, [ids[a:b].astype("<u4").tobytes() for a, b in zip(cut, cut[1:])]).as_bytes()
    except zstandard.ZstdError:  # too little varied data for a dictionary
        return b""


def _context(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_shards(docs: DataFrame, tokenizer: str, folder: str, dictionary: bytes, shards: int) -> DataFrame:
    """Encode whole texts and write shard files into ``folder``; returns the manifest (path, documents, ids, start).

    ``docs`` has doc_id (long) and text.  Shards are ranges of doc_id; equal ids stay together, ordered by text.
    ``start`` counts the ids of all shards before.  Each attempt of a task writes a file of its own and the manifest
    names those that counted, so a lost executor leaves at most an unused file.
    """
    spark = docs.sparkSession
    digest = hashlib.sha256(dictionary).digest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, out = None, None
        keys, offsets, counts, at = [], [], [], 0
        press = zstandard.ZstdCompressor(level=3, **_context(dictionary))
        for part in text_slices(batches):
            if out is None:
                files, root = pa.fs.FileSystem.from_uri(folder)
                files.create_dir(root, recursive=True)
                path = f"{root}/{uuid.uuid4().hex}.tokens"
                out = files.open_output_stream(path, compression=None)
            ids, cut = encoder(tokenizer).encode(part.column("text"))
            raw = ids.astype("<u4").tobytes()
            for a, b in zip(cut.tolist(), cut[1:].tolist()):
                frame = press.compress(raw[4 * a:4 * b])
                out.write(frame)
                offsets.append(at)
                at += len(frame)
            keys.append(part.column("doc_id").to_numpy())
            counts.append(np.diff(cut))
        if out is None:
            return
        key, count = np.concatenate(keys), np.concatenate(counts)
        for x in (key, np.array([*offsets, at]), count):
            out.write(x.astype("<i8").tobytes())
        out.write(struct.pack(FOOTER, len(key), at, digest, MAGIC))
        out.close()
        yield pa.RecordBatch.from_pydict({"path": [path], "first": [int(key[0])], "documents": [len(key)], "ids": [int(count.sum())]})

    manifest = f"{folder}-manifest"
    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, "path string, first long, documents long, ids long").write.parquet(manifest))
    rows = sorted(spark.read.parquet(manifest).collect(), key=lambda r: r["first"])  # one small row for each shard
    start, listed = 0, []
    for r in rows:
        listed.append((r["path"], r["documents"], r["ids"], start))
        start += r["ids"]
    return spark.createDataFrame(listed, "path string, documents long, ids long, start long")


class Shard:
    """Reads a shard file; ``read`` takes one document by its place, ``find`` its places by key."""

    def __init__(self, files: pa.fs.FileSystem, path: str, dictionary: bytes):
        self.file = files.open_input_file(path)
        end = self.file.size()
        n, index, digest, magic = struct.unpack(FOOTER, self.file.read_at(struct.calcsize(FOOTER), end - struct.calcsize(FOOTER)))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} needs another dictionary")
        table = np.frombuffer(self.file.read_at(8 * (3 * n + 1), index), "<i8")
        self.keys, self.offsets, self.counts = table[:n], table[n:2 * n + 1], table[2 * n + 1:]
        self.press = zstandard.ZstdDecompressor(**_context(dictionary))

    def read(self, i: int) -> np.ndarray:
        frame = self.file.read_at(int(self.offsets[i + 1] - self.offsets[i]), int(self.offsets[i]))
        return np.frombuffer(self.press.decompress(frame), "<u4")

    def find(self, key: int) -> range:
        return range(*np.searchsorted(self.keys, [key, key + 1]).tolist())


def read_shards(manifest: DataFrame, folder: str, dictionary: bytes) -> DataFrame:
    """Every document of the shards: doc_id, start, n_tokens and the CRC-32 of its ids as little-endian integers."""
    columns = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(files, row["path"], dictionary)
                start = row["start"] + np.cumsum(shard.counts) - shard.counts
                crc = np.fromiter((zlib.crc32(shard.read(i)) for i in range(len(shard.keys))), np.int64, len(shard.keys))
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (shard.keys, start, shard.counts, crc)], names=columns)

    n = max(1, manifest.count())
    return manifest.repartition(n).mapInArrow(read, ", ".join(f"{c} long" for c in columns))


def partitions_for(docs: DataFrame) -> int:
    """As many partitions as the scan or the session's shuffles have, whichever is more."""
    return max(docs.rdd.getNumPartitions(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_round_trip(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of every document to shard files and describe each document as read back from them."""
    tokenizer = tokenizer or default_tokenizer()
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    folder = run_folder(spark, "tokens")
    folder = folder if "file:" in folder or "://" in folder else f"file://{folder}"
    dictionary = train_dictionary(docs, tokenizer)
    return read_shards(write_shards(docs, tokenizer, folder, dictionary, partitions_for(docs)), folder, dictionary)
