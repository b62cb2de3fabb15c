"""Filters over whole rows that decide by a document's text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import words as W
from ordermill.llm.storage import stored


def keep_texts(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, all columns, whose ``text`` passes ``keep``; nothing is moved between executors."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.slices(batch.column(place)):
                yield batch.slice(at, len(texts)).filter(pa.array(keep(texts)))

    return docs.mapInArrow(run, docs.schema)


#: Bits of the filter that tells apart, before any row is moved, which ids may be in a list.
FILTER_BITS = 1 << 26
_WORD = 1 << 15


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores behind it if ``docs`` has such a column already."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _marked(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a new column, and its name: False only if ``doc_id`` is not in ``ids``.

    The filter is a bitmap over hashes of the ids. It is broadcast: its size is
    fixed, 8 MB, however many ids there are.
    """
    def place(i):
        return F.pmod(F.xxhash64(F.col(i).cast("long")), F.lit(FILTER_BITS))

    part, held, listed = (unused(docs, name) for name in ("part", "bits", "listed"))
    bits = ids.filter("doc_id is not null").select(place("doc_id").alias("at")) \
        .groupBy(F.floor(F.col("at") / _WORD).alias(part)).agg(F.bitmap_construct_agg(F.col("at") % _WORD).alias(held))
    at = place("doc_id") % _WORD
    byte = F.conv(F.hex(F.substring(F.col(held), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = F.floor(place("doc_id") / _WORD) == F.col(part)
    return docs.join(F.broadcast(bits), hit, "left") \
        .withColumn(listed, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop(part, held), listed


def among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``; hardly any other text is moved between executors."""
    marked, listed = _marked(docs, ids)
    return marked.filter(F.col(listed)).join(ids.select("doc_id").distinct(), "doc_id", "left_semi") \
        .select(*docs.columns)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``dropped``; rows with a NULL id stay.

    Hardly any text that is kept is moved between executors.
    """
    marked, listed = _marked(docs, dropped)
    unsure = marked.filter(F.col(listed)).join(dropped.select("doc_id").distinct(), "doc_id", "left_anti")
    return marked.filter(~F.col(listed)).select(*docs.columns).unionByName(unsure.select(*docs.columns))


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """One row of each ``doc_id``; rows with a NULL id all stay. Only rows with a repeated id are moved."""
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1")
    repeated = stored(repeated.select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    again = among(docs, repeated).dropDuplicates(["doc_id"])
    return without(docs, repeated).unionByName(again)


def per_text(docs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``keep(docs)``, where texts without a ``doc_id`` of their own are told apart by other ids.

    These are different texts that share an id, and texts without one. They are
    stored, as ``keep`` may read its documents many times; without any, ``keep``
    reads ``docs`` itself.
    """
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1 or doc_id is null")
    shared = stored(shared.select("doc_id"), "shared-ids")
    given = unused(docs, "given_id")
    own = docs.withColumn(given, F.col("doc_id"))
    if not shared.isEmpty():
        unclear = stored(among(own, shared).unionByName(own.filter("doc_id is null"))
                         .withColumn("doc_id", F.xxhash64("doc_id", "text")), "unclear-ids")
        own = without(own.filter("doc_id is not null"), shared).unionByName(unclear)
    return keep(own).withColumn("doc_id", F.col(given)).drop(given)
