"""Byte-level BPE encoding and decoding with the tokenizers library.

The vocabulary comes from a file of ranked byte strings. Each byte is shown to
the library as one printable character; decoding turns those characters back
by the reversed table. Tokens can end within a character, so character
positions are derived from byte positions, and a decoded part of a text shows
a character cut in two as a replacement character.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermill.llm import words as W
from ordermill.llm.chunks import ChunkEncoder, byte_characters, ranges

#: How the rank files' vocabularies split a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_json(spark: SparkSession, rank_file: str) -> str:
    """The library's description of the tokenizer whose ranks lie in ``rank_file``.

    A merge joins any two tokens whose bytes together are a token; the lowest rank goes first.
    """
    lines = spark.sparkContext.textFile(rank_file).collect() if "://" in rank_file else open(rank_file).read().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}
    chars = byte_characters()
    shown = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        halves = [(token[:i], token[i:]) for i in range(1, len(token))]
        known = [(a, b) for a, b in halves if a in ranks and b in ranks]
        merges += [[shown[a], shown[b]] for a, b in sorted(known, key=lambda x: (ranks[x[0]], ranks[x[1]]))]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": PATTERN}, "behavior": "Isolated", "invert": False}, byte_level]},
        "post_processor": None, "decoder": byte_level,
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                  "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "ignore_merges": False,
                  "vocab": {shown[token]: rank for token, rank in ranks.items()}, "merges": merges}})

#: Distinct chunks of text that a task remembers, and bytes of text that it handles at once.
REMEMBERED, SLICE_BYTES = 200_000, 1 << 20


class ByteBpe:
    """Encoder and decoder of one task."""

    def __init__(self, description: str):
        # A task has one core; the library's threads would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(description)
        self.encode = ChunkEncoder(self.tokenizer, remembered=REMEMBERED)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = self.tokenizer.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            tokens[number] = bytes(byte_of[c] for c in token)
        self.sizes = np.array([len(t) for t in tokens])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def decode_bytes(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ``ids`` in order."""
        return self.bytes[ranges(self.places[ids], self.sizes[ids])]

    def decode(self, ids: np.ndarray) -> str:
        """Text of some tokens; characters cut at either end become U+FFFD."""
        return self.decode_bytes(np.asarray(ids, dtype=np.int64)).tobytes().decode("utf-8", "replace")

    def spans(self, texts: pa.Array, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's first character and the one after its last, within its text.

        A character cut between tokens belongs to all of them.
        """
        data, offsets = W.text_bytes(texts)
        end = np.cumsum(self.sizes[ids])
        start = end - self.sizes[ids]
        begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        base = np.repeat(begun[offsets[:-1]], np.diff(first))
        inside = np.append((data & 0xC0) == 0x80, False)
        return begun[start] - inside[start] - base, begun[end] - base


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token ids and character spans of every whole text.

    Returns ``doc_id``, ``ids``, ``starts`` and ``ends`` (character positions),
    one row per row of ``docs``. NULL texts count as empty and have no tokens.
    """
    description = tokenizer_json(docs.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe(description)
        for batch in batches:
            for at, texts in W.slices(batch.column(1), SLICE_BYTES):
                ids, first = codec.encode(texts)
                starts, ends = codec.spans(texts, ids, first)
                lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x, pa.int32()))
                         for x in (ids.astype(np.int32), starts, ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *lists],
                                                 names=["doc_id", "ids", "starts", "ends"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """Texts of ``ids``: ``doc_id`` and ``text``. NULL lists give empty texts."""
    description = tokenizer_json(tokens.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe(description)
        for batch in batches:
            texts = [codec.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return tokens.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")) \
        .mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, rank_file: str, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids and fingerprint both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit numbers), ``decoded_sha256`` (of the decoded
    bytes), ``round_trip`` (the decoded bytes are the text's) and, with
    ``keep_ids``, ``ids``. NULL texts count as empty.
    """
    description = tokenizer_json(docs.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256
        codec = ByteBpe(description)
        for batch in batches:
            for at, texts in W.slices(batch.column(1), SLICE_BYTES):
                ids, first = codec.encode(texts)
                data, offsets = W.text_bytes(texts)
                back = codec.decode_bytes(ids)
                ends = np.concatenate([[0], np.cumsum(codec.sizes[ids])])[first]
                raw, text, words = back.tobytes(), data.tobytes(), ids.astype("<u4").tobytes()
                rows = [(sha256(words[4 * a:4 * b]).hexdigest(), sha256(raw[c:d]).hexdigest(), raw[c:d] == text[e:f])
                        for a, b, c, d, e, f in zip(first, first[1:], ends, ends[1:], offsets, offsets[1:], strict=False)]
                kept = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.astype(np.int32)))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(np.diff(first)),
                     *(pa.array([r[k] for r in rows]) for k in range(3)), *kept * keep_ids],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "round_trip", *["ids"] * keep_ids])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, round_trip boolean"
                    + ", ids array<int>" * keep_ids)
