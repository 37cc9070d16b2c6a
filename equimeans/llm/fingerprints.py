"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

Each paragraph is hashed to a wide vector and a document's fingerprint is the
sum of its paragraphs' vectors, each lane modulo a power of two. Equal
multisets of paragraphs give equal fingerprints in any order, and a paragraph
is added to or taken from a fingerprint without reading the document again.

Lanes 0 to 3 are sums of 32-bit hashes of whole paragraphs and tell documents
apart. Lane 4 counts the paragraphs' phrases, and each further lane holds two
counts of the phrases that have a certain hash bit set. Documents that share
many phrases have similar counts, which gives their likeness.

A phrase begins with each line and at each word whose first character is not one
of b to r. Where phrases begin depends only on the words there, so an edit
changes few of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = 4
_PACKED = 31
_TWO_BITS = 1 | 1 << 32
_COUNT = (1 << 32) - 1
_PHRASE_START = r"\n| (?=[^b-r])"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of integers; a null text counts as empty.

    Paragraphs are the text's lines. The counts hold more phrases than a string
    can have.
    """
    known = F.coalesce(text.cast("string"), F.lit(""))
    paragraphs = F.transform(F.split(known, "\n"), lambda p: F.struct(F.xxhash64(p).alias("x"), F.xxhash64(p, F.lit(1)).alias("y")))
    phrases = F.transform(F.split(known, _PHRASE_START), lambda p: F.xxhash64(p))

    def total(items: Column, value) -> Column:
        return F.aggregate(items, F.lit(0).cast("long"), lambda sum_, item: sum_ + value(item))

    def low(name: str):
        return lambda p: p[name].bitwiseAND(0xFFFFFFFF)

    def high(name: str):
        return lambda p: F.shiftrightunsigned(p[name], 32)

    def whole(ps: Column) -> Column:
        return F.array(*(total(ps, half(name)).bitwiseAND(0xFFFFFFFF) for name in ("x", "y") for half in (low, high)))

    def counts(ss: Column) -> Column:
        bits = [total(ss, lambda s, k=k: F.shiftrightunsigned(s, k).bitwiseAND(_TWO_BITS)) for k in range(_PACKED)]
        return F.array(F.size(ss).cast("long"), *bits)

    return F.concat(F.transform(F.array(paragraphs), whole)[0], F.transform(F.array(phrases), counts)[0])


def added(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of both documents together."""
    return F.transform(F.zip_with(a, b, lambda x, y: x + y), _wrapped)


def removed(a: Column, b: Column) -> Column:
    """Fingerprint of document ``a`` without the paragraphs of ``b``, all of which it must hold."""
    return F.transform(F.zip_with(a, b, lambda x, y: x - y), _wrapped)


def _wrapped(lane: Column, index: Column) -> Column:
    return F.when(index < _WHOLE, lane.bitwiseAND(0xFFFFFFFF)).otherwise(lane)


def as_text(print_: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    return F.array_join(F.transform(print_, lambda lane: F.lpad(F.hex(lane), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimate from 0 to 1 of the share of phrases in common; 1 for equal fingerprints.

    The estimate is the cosine between the signed bit counts, with a standard
    error of about 0.13 for unrelated documents.
    """

    def lane(packed: Column, k: int, phrases: Column) -> Column:
        return (F.shiftrightunsigned(packed, 32 * k).bitwiseAND(_COUNT) * 2 - phrases).cast("double")

    def dot(x: Column, y: Column) -> Column:
        n, m = x[_WHOLE], y[_WHOLE]
        parts = F.zip_with(
            F.slice(x, _WHOLE + 2, _PACKED),
            F.slice(y, _WHOLE + 2, _PACKED),
            lambda p, q: reduce(lambda s, t: s + t, (lane(p, k, n) * lane(q, k, m) for k in range(2))),
        )
        return F.aggregate(parts, F.lit(0.0), lambda s, t: s + t)

    cosine = dot(a, b) / F.greatest(F.sqrt(dot(a, a) * dot(b, b)), F.lit(1.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
