"""Folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: the CRC-32 of its id as text, modulo ``folds``. NULL ids are in no fold."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of each class, chosen by a hash of their id.

    Returns ``doc_id``, ``text``, ``label`` (0 or 1) and ``weight``, the number
    of labelled documents each one stands for. Rows without an id or a label
    are left out; of several labels for an id the largest counts.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)) \
        .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    picked = None
    for value, total in sorted(totals.items()):
        part = known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) \
            .withColumn("weight", F.lit(total / min(total, per_class)))
        picked = part if picked is None else picked.unionByName(part)
    if picked is None:
        picked = known.withColumn("weight", F.lit(1.0))
    # At most two times ``per_class`` rows, whatever the number of labels.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
