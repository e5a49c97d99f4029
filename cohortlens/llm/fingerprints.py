"""Bottom-k fingerprints of documents, as column expressions.

A fingerprint is the sorted array of the ``k`` smallest distinct hashes of a text's word shingles.
Fingerprints of parts merge into that of the whole, and two of them estimate how much their texts
resemble or contain each other. All run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5


def shingle_hashes(text: Column, shingle: int = SHINGLE) -> Column:
    """One hash per run of ``shingle`` words; a shorter text is one run, an empty or null one has none."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - shingle, F.lit(0))),
                           lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(shingle))))

    # a one-element transform binds the word hashes once
    each = F.transform(F.array(hashes), lambda h: F.when(F.size(h) > 0, runs(h)).otherwise(
        F.array().cast("array<bigint>")))
    return F.get(each, F.lit(0))


def fingerprint(text: Column, k: int = SIZE, shingle: int = SHINGLE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, shingle))), 1, k)


def merged(a: Column, b: Column, k: int = SIZE) -> Column:
    """The fingerprint of two parts together (a shingle across their border is in neither)."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.get(a, F.lit(k - 1)).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of common shingles among all of both texts (two empty texts: 1)."""
    smallest = merged(a, b, k)
    both = F.size(F.array_intersect(F.array_intersect(a, b), smallest))
    return F.when(F.size(smallest) == 0, F.lit(1.0)).otherwise(both / F.size(smallest))


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has (an empty ``a``: 1)."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
