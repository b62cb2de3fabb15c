"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range, so it grows with the text and two fingerprints can be compared however
unequal their texts are: the hashes that both keep estimate how much of one
text is contained in the other. A text none of whose hashes is that low keeps
its lowest one. Fingerprints merge: the sketch of several texts follows from
theirs alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One in so many hashes is kept.
SCALE = 4
_LIMIT = -(1 << 63) + (1 << 64) // SCALE
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def sketch(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """Ascending kept hashes of the text's runs of ``n`` words, or of all its words if it has fewer.

    Words are runs without ASCII white space. NULL texts and texts without words have an empty sketch.
    """
    # The array is bound to a name once; its words are hashed once each.
    words = F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != ""),
                        lambda w: F.xxhash64(w))

    def runs(own: Column) -> Column:
        last = F.greatest(F.size(own) - n, F.lit(0))
        return F.when(F.size(own) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            *[F.get(own, i + k) for k in range(n)]))).otherwise(F.array().cast("array<bigint>"))

    def keep(hashes: Column) -> Column:
        low = F.filter(hashes, lambda h: h < _LIMIT)
        return F.when((F.size(low) > 0) | (F.size(hashes) == 0), F.array_sort(F.array_distinct(low))) \
            .otherwise(F.array(F.array_min(hashes)))

    return _bound(_bound(words, runs), keep)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def as_text(kept: Column) -> Column:
    """A sketch as text: its hashes as 16 hexadecimal digits each, ascending."""
    return F.array_join(F.transform(kept, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def merged(a: Column, b: Column) -> Column:
    """The sketch of both texts' shingles together."""
    both = F.array_sort(F.array_union(a, b))
    low = F.filter(both, lambda h: h < _LIMIT)
    return F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second one holds; 1 if the first has none."""
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a)).otherwise(F.lit(1.0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of both texts' shingles that they have in common; 1 if neither has any."""
    return F.when(F.size(a) + F.size(b) > 0, F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))) \
        .otherwise(F.lit(1.0))
