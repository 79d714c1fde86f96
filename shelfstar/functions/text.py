"""Helpers for cleaning, classifying and comparing text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_mojibake(text: Column) -> Column:
    """Remove the ``Â`` left by decoding a UTF-8 currency sign as Latin-1, then strip whitespace."""
    return strip_text(F.replace(text, F.lit("Â")))


def contains_flag(text: Column, substring: str) -> Column:
    """Return whether the text contains ``substring`` (case-sensitive); false for null."""
    return F.coalesce(text.contains(substring), F.lit(False))


def flag_label(flag: Column, true_label: str, false_label: str) -> Column:
    """Map a boolean flag to one of two labels, treating null as false."""
    return F.when(flag, true_label).otherwise(false_label)


def map_ordinal(word: Column, words: Sequence[str]) -> Column:
    """Return the 1-based position of ``word`` in ``words``, or 0 if it is null or not found."""
    return F.coalesce(F.array_position(F.lit(list(words)), word).cast("int"), F.lit(0))


def first_token_excluding(text: Column, excluded: str) -> Column:
    """Return the first whitespace-separated token other than ``excluded``, or null."""
    return F.get(
        F.array_remove(F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0), excluded), 0
    )


def first_matching_label(cases: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null."""
    return F.coalesce(*(F.when(condition, label) for label, condition in cases.items()))


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in the given order."""
    return F.array_compact(
        F.array(*(F.when(case, label) for label, case in cases.items()))
    )


def fingerprint(*columns: str) -> Column:
    """Hash the columns into a 32-byte SHA-256 digest for equality comparisons.

    Values are length-prefixed, so nulls, empty strings and shifted column boundaries do not collide.
    """
    parts = []
    for name in columns:
        value = F.col(name).cast("string")
        parts += [F.coalesce(F.octet_length(value), F.lit(-1)).cast("string"), value]
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256))


def trigrams(text: Column) -> Column:
    """Return the sorted distinct character trigrams, after normalizing case and whitespace."""
    normalized = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    ngrams = F.regexp_extract_all(normalized, F.lit(r"(?s)(?=(...))."), 1)
    return F.sort_array(F.array_distinct(ngrams))
