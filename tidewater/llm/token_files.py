"""Tokenised documents as flat files of unsigned integers, with 64-bit document offsets.

Documents are sorted by id over all files, or shuffled.  A part has three files: ``.ids`` (one unsigned
integer for each token, 16 bits wide if the vocabulary fits, else 32), ``.offsets`` (signed 64-bit:
where each document begins, and the end of the last) and ``.docs`` (signed 64-bit document ids).  All are
little-endian, without a header, so they can be memory-mapped.  The manifest has a row for each
part; its ``base``, the number of tokens in all parts before, is a prefix sum over the parts.

A retried task writes new files and the manifest names only those of the attempt that counted.
Null texts are empty, null ids come first and are stored as the smallest 64-bit integer.  Repeated
rows are documents of their own.  An empty table gives no part.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import documents, prepare
from tidewater.llm.words import SPACE, distinct, hash_spans, pieces, text_bytes, word_spans
from tidewater.session import work_dir

END_ID = 2
NO_ID = -(1 << 63)
PARTS = "part bigint, name string, width int, n_docs bigint, n_tokens bigint"
DOCS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class Encoder:
    """Encodes whole columns of text; each distinct piece of text is tokenised once.

    A byte-level tokenizer never joins the end of a word with the white space after it, so a text
    can be cut there and its pieces encoded on their own.  Distinct pieces are told apart by a
    64-bit hash.  Texts of other tokenizers are encoded whole.
    """

    MOST = 4_000_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        before = spec["pre_tokenizer"] or {}
        self.cuts = spec["normalizer"] is None and before.get("type") == "ByteLevel" and (
            before.get("use_regex", True) and not before["add_prefix_space"])
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = 2 if max(vocabulary.values(), default=0) < 1 << 16 else 4
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token)
        self.forget()

    def forget(self) -> None:
        """Empty the store of known pieces."""
        self.keys, self.at, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool, self.used = np.zeros(1 << 20, np.uint32), 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Tokenise new pieces; those that begin with white space and end with none go joined."""
        last = data[ends - 1]
        joined = SPACE[data[starts]] & ~SPACE[last] & (last < 128)
        order, parts, counts = [], [], []

        def add(which: np.ndarray, ids: list[int] | np.ndarray, sizes: np.ndarray) -> None:
            order.append(which)
            parts.append(np.asarray(ids, np.uint32))
            counts.append(sizes)

        def singly(which: np.ndarray) -> None:
            found = self._ids([data[a:b].tobytes().decode() for a, b in zip(starts[which], ends[which])])
            add(which, [i for x in found for i in x], np.array([len(x) for x in found], np.int64))

        together, rest = np.flatnonzero(joined), np.flatnonzero(~joined)
        for k in range(0, len(together), 512):
            which = together[k : k + 512]
            sizes = ends[which] - starts[which]
            stops = np.cumsum(sizes)
            text = data[np.repeat(starts[which] - stops + sizes, sizes) + np.arange(stops[-1])]
            found = np.array(self._ids([text.tobytes().decode()])[0], np.uint32)
            reached = np.cumsum(self.sizes[found])
            at = np.searchsorted(reached, stops)
            if at[-1] < len(reached) and np.array_equal(reached[at], stops):
                add(which, found, np.diff(at, prepend=-1))
            else:
                singly(which)
        if len(rest):
            singly(rest)
        new, sizes = np.concatenate(parts), np.concatenate(counts)
        while self.used + len(new) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used : self.used + len(new)] = new
        at = self.used + np.cumsum(sizes) - sizes
        self.used += len(new)
        keys = np.concatenate([self.keys, keys[np.concatenate(order)]])
        by_key = np.argsort(keys, kind="stable")
        self.keys = keys[by_key]
        self.at, self.counts = np.concatenate([self.at, at])[by_key], np.concatenate([self.counts, sizes])[by_key]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and the number of each text's tokens."""
        if not self.cuts:
            ids = self._ids(column.to_pylist())
            return np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids], np.int64)
        data, at = text_bytes(column)
        _, ends = word_spans(data, at)
        last = data[ends - 1]
        lead = np.where(ends > 2, data[ends - 3], 0)
        spaces = (last >= 128) & ((data[ends - 2] == 0xC2) | (lead >= 0xE1) & (lead <= 0xE3))
        bounds = distinct(np.concatenate([ends[~spaces], at]))
        hashes = hash_spans(data, bounds[:-1], bounds[1:], fold=False)
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.MOST:
            self.forget()
        place = np.searchsorted(self.keys, keys)
        known = place < len(self.keys)
        known[known] = self.keys[place[known]] == keys[known]
        if not known.all():
            new = first[~known]
            self._learn(keys[~known], data, bounds[new], bounds[new + 1])
            place = np.searchsorted(self.keys, keys)
        place = place[inverse]
        counts = self.counts[place]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.pool[np.repeat(self.at[place] - total[:-1], counts) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(bounds, at)])


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept for the next task of this worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def write_tokens(df: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                 end_id: int = END_ID, shuffled: int | None = None) -> DataFrame:
    """Write all texts under ``path``, each followed by ``end_id``, and return the manifest.

    ``tokenizer`` is a file that every worker can read.  Documents are in ascending order of id, or with ``shuffled``, a
    seed, in a random one: then copies lie apart, and any stretch of the files has about the same mixture as the whole.
    """
    spark = prepare(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        width = encode.width if end_id < 1 << 16 else 4
        name = f"{part:08d}-{uuid.uuid4().hex}"
        files, folder = store(path)
        n_docs = n_tokens = 0
        outs = []
        for batch in batches:
            for piece in pieces(batch, "text"):
                if not outs:
                    files.create_dir(folder)
                    outs = [files.open_output_stream(f"{folder}/{name}.{kind}") for kind in ("ids", "offsets", "docs")]
                ids, counts = encode.encode(piece.column(1))
                stops = np.cumsum(counts + 1)
                whole = np.full(stops[-1], end_id, f"<u{width}")
                inside = np.ones(len(whole), bool)
                inside[stops - 1] = False
                whole[inside] = ids
                outs[0].write(whole.tobytes())
                outs[1].write((n_tokens + stops - counts - 1).astype("<i8").tobytes())
                outs[2].write(piece.column(0).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                n_docs, n_tokens = n_docs + len(counts), n_tokens + int(stops[-1])
        if outs:
            outs[1].write(np.array([n_tokens], "<i8").tobytes())
            for out in outs:
                out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([name]), pa.array([width], pa.int32()),
                 pa.array([n_docs], pa.int64()), pa.array([n_tokens], pa.int64())],
                names=["part", "name", "width", "n_docs", "n_tokens"])

    rows = df.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    if shuffled is None:
        dealt = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    else:
        placed = rows.withColumn("place", F.rand(shuffled))
        dealt = placed.repartitionByRange("place").sortWithinPartitions("place").drop("place")
    dealt.mapInArrow(run, PARTS).write.parquet(f"{path}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.parquet(f"{path}/parts")
    parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document, from the memory-mapped files: its place, length and checksum."""
    manifest = prepare(spark).read.parquet(f"{path}/manifest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = store(path)

        def mapped(name: str, kind: str) -> np.ndarray:
            if isinstance(files, fs.LocalFileSystem):
                return np.memmap(f"{folder}/{name}", kind, "r")
            return np.frombuffer(files.open_input_file(f"{folder}/{name}").read(), kind)

        for batch in batches:
            for part in batch.to_pylist():
                ids = mapped(part["name"] + ".ids", f"<u{part['width']}")
                offsets = mapped(part["name"] + ".offsets", "<i8")
                docs = mapped(part["name"] + ".docs", "<i8")
                for i in range(0, len(docs), 10_000):
                    own = offsets[i : i + 10_001]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(own[:-1], own[1:])]
                    names = np.array(docs[i : i + 10_000])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, pa.int64(), mask=names == NO_ID), pa.array(own[:-1] + part["base"]),
                         pa.array(np.diff(own)), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return manifest.repartition(max(1, manifest.count())).mapInArrow(run, DOCS)


def tokenise(df: DataFrame, tokenizer: str, shuffled: int | None = None) -> DataFrame:
    """Write documents to a new folder of token files and read their places and checksums back."""
    path = work_dir(df.sparkSession, "tokens")
    write_tokens(df, path, tokenizer, shuffled=shuffled)
    return read_tokens(df.sparkSession, path)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents with the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return tokenise(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
