"""Document fingerprints by winnowing.

A text is cut into tokens, every run of ``GRAM`` tokens is hashed, and of each
``WINDOW`` consecutive hashes the smallest is kept, the rightmost of equal
ones.  Two texts that share any run of GRAM + WINDOW - 1 tokens therefore
share a fingerprint.  All steps are array functions on one row, so nothing is
shuffled and a text is never split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from minecart.llm.expressions import let

#: Tokens hashed together.
GRAM = 3
#: Consecutive hashes of which one is kept.
WINDOW = 5
# A token is a run of at most 16 characters below the CJK blocks without white
# space, or any one character above; so texts without spaces have tokens too.
TOKEN = r"[\x21-\x{2E7F}]{1,16}|\S"

# A gram is one number: 32 bits of its hash, then 31 bits that fall as its
# position rises.  The smallest number is the smallest hash, rightmost first.
_POSITION_BITS = 31
_LAST_POSITION = (1 << _POSITION_BITS) - 1


def _grams(tokens: Column) -> Column:
    def packed(i: Column) -> Column:
        run = [F.get(tokens, i + j) for j in range(GRAM)]
        high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(*run), 33), _POSITION_BITS)
        return high.bitwiseOR(F.lit(_LAST_POSITION) - i.cast("long"))

    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(tokens) - GRAM, F.lit(0))), packed)


def _minima(grams: Column) -> Column:
    def smallest(i: Column) -> Column:
        return F.least(*[F.get(grams, i + j) for j in range(WINDOW)])

    starts = F.sequence(F.lit(0), F.greatest(F.size(grams) - WINDOW, F.lit(0)))
    return F.array_distinct(F.transform(starts, smallest))


def winnow(text: Column) -> Column:
    """Fingerprints of a text as array<bigint>, in order of position.

    Texts with fewer than GRAM tokens have one gram, and with fewer than
    WINDOW grams one window.  Null and texts without a token have none.
    """
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))
    return let(tokens, lambda t: F.when(F.size(t) > 0, let(_grams(t), _minima))
               .otherwise(F.array().cast("array<bigint>")))


def gram_hash(fingerprint: Column) -> Column:
    """Hash of one fingerprint, without its position."""
    return F.shiftright(fingerprint, _POSITION_BITS)


def gram_position(fingerprint: Column) -> Column:
    """Index of the fingerprint's first token in the text, from 0."""
    return F.lit(_LAST_POSITION) - fingerprint.bitwiseAND(F.lit(_LAST_POSITION))


def fingerprint_text(fingerprints: Column) -> Column:
    """Fingerprints as text: ``hash@position`` in hexadecimal and decimal, by position."""
    return F.array_join(F.transform(fingerprints, lambda x: F.concat(
        F.hex(gram_hash(x)), F.lit("@"), gram_position(x).cast("string"))), " ")


def hashes(fingerprints: Column) -> Column:
    """Distinct hashes of an array of fingerprints."""
    return F.array_distinct(F.transform(fingerprints, gram_hash))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays of distinct hashes; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b)).cast("double")
    return F.coalesce(F.try_divide(shared, F.size(a) + F.size(b) - shared), F.lit(1.0))


def add_fingerprints(docs, text: str = "text", into: str = "fingerprint"):
    """Add the fingerprints of column ``text`` to a DataFrame as column ``into``."""
    return docs.withColumn(into, winnow(F.col(text)))
