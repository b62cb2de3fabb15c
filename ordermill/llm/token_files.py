"""Token ids of a corpus in a compact binary file format.

A file row holds consecutive documents in ascending ``doc_id`` order. Their ids
lie one after another in blocks of 1,024. A block stores its smallest id and
each id's distance from it in as many bits as most of the distances need; the
few that need more keep their upper bits in an exception list (patched frame
of reference). An index gives every block's first byte, so any range of tokens
can be read without unpacking the rest.

The rows are written through Spark as a Parquet table, which works on every
store and lets a lost task be repeated.

Payload, all little-endian: block count and id count (uint32 each); the block
index (uint32 per block, from the payload's start); then per block its minimum
(uint32), width and number of exceptions (uint16 each), the packed distances
(``width`` times 128 bytes), the exceptions' places (uint16) and upper bits
(uint32).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermill.llm import words as W
from ordermill.llm.chunks import ChunkEncoder

BLOCK = 1024
#: Share of a block's distances that its width must hold.
PERCENTILE = 0.97


def _bits(values: np.ndarray) -> np.ndarray:
    """Number of bits of each value below 2^32."""
    return np.where(values > 0, np.floor(np.log2(np.maximum(values, 1))).astype(np.int64) + 1, 0)


def _pack_blocks(rows: np.ndarray, width: int) -> np.ndarray:
    """Rows of 1,024 values below 2^width as rows of ``width`` times 16 64-bit words, 64 values to ``width`` words."""
    lanes = np.ascontiguousarray(rows.reshape(len(rows), -1, 64).transpose(2, 0, 1)).astype(np.uint64)
    out = np.zeros((width, *lanes.shape[1:]), dtype=np.uint64)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        out[word] |= lanes[k] << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= lanes[k] >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.transpose(1, 2, 0)).reshape(len(rows), -1)


def _unpack_blocks(words: np.ndarray, width: int) -> np.ndarray:
    lanes = np.ascontiguousarray(words.reshape(len(words), -1, width).transpose(2, 0, 1))
    out = np.empty((64, *lanes.shape[1:]), dtype=np.uint64)
    mask = np.uint64((1 << width) - 1)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        value = lanes[word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | (lanes[word + 1] << np.uint64(64 - shift))
        out[k] = value & mask
    return np.ascontiguousarray(out.transpose(1, 2, 0)).reshape(len(words), -1)


def pack(ids: np.ndarray) -> bytes:
    """The payload that holds ``ids``, numbers below 2^32."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.zeros(2, "<u4").tobytes()
    rows = np.full(blocks * BLOCK, ids[-1], dtype=np.uint32)
    rows[:len(ids)] = ids
    rows = rows.reshape(blocks, BLOCK)
    low = rows.min(axis=1)
    rows = rows - low[:, None]
    at = int(PERCENTILE * (BLOCK - 1))
    width = _bits(np.partition(rows, at, axis=1)[:, at])
    over = (rows.astype(np.uint64) >> width[:, None].astype(np.uint64)) if width.max() > 31 else \
        rows >> width[:, None].astype(np.uint32)
    out: list[bytes] = [b""] * blocks
    for w in np.unique(width).tolist():
        own = np.flatnonzero(width == w)
        packed = _pack_blocks(rows[own] & np.uint32((1 << w) - 1), w) if w else np.zeros((len(own), 0), np.uint64)
        for i, words in zip(own.tolist(), packed, strict=True):
            place = np.flatnonzero(over[i])
            out[i] = b"".join([low[i].astype("<u4").tobytes(), np.array([w, len(place)], "<u2").tobytes(),
                               words.astype("<u8").tobytes(), place.astype("<u2").tobytes(),
                               over[i][place].astype("<u4").tobytes()])
    starts = 8 + 4 * blocks + np.concatenate([[0], np.cumsum([len(b) for b in out])[:-1]])
    return np.array([blocks, len(ids)], "<u4").tobytes() + starts.astype("<u4").tobytes() + b"".join(out)


def unpack(payload: bytes, first: int = 0, end: int | None = None) -> np.ndarray:
    """The ids ``first`` to ``end`` (exclusive; all by default) of a payload; only their blocks are read."""
    blocks, n = np.frombuffer(payload, "<u4", 2).tolist()
    end = n if end is None else min(end, n)
    if first >= end:
        return np.zeros(0, np.uint32)
    index = np.frombuffer(payload, "<u4", blocks, 8).astype(np.int64)
    wanted = np.arange(first // BLOCK, -(-end // BLOCK))
    raw = np.frombuffer(payload, np.uint8)
    head = raw[index[wanted][:, None] + np.arange(8)].copy()
    low = head[:, :4].copy().view("<u4").ravel()
    width, over = head[:, 4:].copy().view("<u2").T.astype(np.int64)
    out = np.empty((len(wanted), BLOCK), dtype=np.uint32)
    for w in np.unique(width).tolist():
        own = np.flatnonzero(width == w)
        if w:
            words = raw[index[wanted[own]][:, None] + 8 + np.arange(w * BLOCK // 8)].copy().view("<u8")
            out[own] = _unpack_blocks(words, w)
        else:
            out[own] = 0
    for i in np.flatnonzero(over).tolist():
        at, n_over, w = int(index[wanted[i]]) + 8 + int(width[i]) * BLOCK // 8, int(over[i]), int(width[i])
        place = np.frombuffer(payload, "<u2", n_over, at)
        out[i, place] |= np.frombuffer(payload, "<u4", n_over, at + 2 * n_over) << np.uint32(w)
    out += low[:, None]
    return out.ravel()[first - wanted[0] * BLOCK:end - wanted[0] * BLOCK]


def _description(spark: SparkSession, tokenizer_file: str) -> str:
    if "://" in tokenizer_file:
        return spark.read.text(tokenizer_file, wholetext=True).first()[0]
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encode every whole text, end each with ``end_id`` and write all ids to ``path``.

    Documents go to the files in ascending ``doc_id`` order, NULL ids first and
    repeated ids side by side. NULL texts count as empty. Rows: ``part`` and
    ``segment`` (their order), ``n_ids``, ``doc_ids``, ``lengths`` (ids per
    document) and ``payload``. The tokenizer must lower-case texts and drop
    white space.
    """
    description = _description(docs.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder = ChunkEncoder(Tokenizer.from_str(description), folds=True)
        part, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, texts in W.slices(batch.column(1)):
                ids, first = encoder(texts)
                ids = np.insert(ids, first[1:], end_id)
                lengths = np.diff(first) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([segment]), pa.array([len(ids)]),
                     pa.array([batch.column(0).slice(at, len(texts)).to_pylist()], pa.list_(pa.int64())),
                     pa.array([lengths], pa.list_(pa.int64())), pa.array([pack(ids)], pa.binary())],
                    names=["part", "segment", "n_ids", "doc_ids", "lengths", "payload"])
                segment += 1

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(run, "part long, segment long, n_ids long, doc_ids array<long>, lengths array<long>, "
                         "payload binary").write.option("compression", "zstd").parquet(path)


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold of each document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (CRC-32 of its ids as little-endian unsigned 32-bit
    numbers), one row per document written.
    """
    files = spark.read.parquet(path)
    # One row per written partition, then running sums within each partition.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = files.select("part", "segment", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("ids_before")) \
        .join(parts, "part").select("part", "segment", (F.col("part_start") + F.col("ids_before")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32
        for batch in batches:
            for i in range(len(batch)):
                raw = unpack(batch.column("payload")[i].as_py()).astype("<u4").tobytes()
                lengths = batch.column("lengths")[i].values.to_numpy()
                end = np.cumsum(lengths)
                sums = [crc32(raw[4 * a:4 * b]) for a, b in zip((end - lengths).tolist(), end.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(batch.column("start")[i].as_py() + end - lengths),
                     pa.array(lengths), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.join(F.broadcast(segments), ["part", "segment"]).select("doc_ids", "lengths", "payload", "start") \
        .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
