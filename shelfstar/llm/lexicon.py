"""Abusive-language lexicon: a base word list, de-obfuscation, and terms learned from labels."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.frames import make_text_udf
from shelfstar.llm.texts import BoundedCache, Texts

# Common English insults and profanity. Terms in other languages are learned from the labels.
ABUSIVE_WORDS = frozenset("""
    arsehole asshole bastard bitch bullshit cretin dickhead disgusting dumb dumbass filth fool fuck
    fucker fucking idiot idiotic idiots imbecile jerk loser losers moron morons pathetic prick scum
    scumbag shit slut stupid twat ugly vermin wanker whore worthless
    """.split())
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = frozenset("""
    you your yours yourself youre u ur du dich dir dein deine euch tu te toi ton ta vous votre
    tú ti tus usted ustedes vosotros
    """.split())
STEM_LENGTHS = (4, 5, 6, 7)

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_TOKEN_CORE_PATTERN = re.compile(r"[^\W_](?:.*[^\W_])?", re.DOTALL)
_OBFUSCATION_PATTERN = re.compile(r"[^\W\d_][\d@$!*#._]++[^\W\d_]|([^\W\d_])\1\1")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
_MAX_WORD_LENGTH = 40

# Term thresholds: (minimum toxic rate, minimum log-likelihood ratio against the base rate).
_STRONG, _WEAK = (0.7, 12.0), (0.45, 6.0)


def plain_spelling(token: str) -> str:
    """Lowercase a token, strip punctuation, decode leetspeak and collapse elongated letters."""
    core = _TOKEN_CORE_PATTERN.search(token.lower())
    if not core or core[0].isdigit():
        return ""
    letters = (
        core[0]
        if core[0].isalpha()
        else re.sub(r"[\W_]", "", core[0].translate(_LEETSPEAK_TABLE))
    )
    return _REPEATED_CHAR_PATTERN.sub(r"\1", letters)


def is_obfuscated(token: str) -> bool:
    """Return whether a token has digits or symbols between letters, or a letter 3+ times in a row."""
    return bool(_OBFUSCATION_PATTERN.search(token))


def extract_terms(word: str) -> list[str]:
    """Return a word and its prefix stems, which end in ``*``."""
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if len(word) >= length),
    ]


@dataclass(frozen=True)
class Lexicon:
    """Known abusive words, plus learned terms with strong or weak evidence of toxicity."""

    listed: frozenset[str]
    strong: frozenset[str]
    weak: frozenset[str]


@dataclass(frozen=True)
class TermCounts:
    """Occurrence counts by fold and label, for each candidate in ``terms`` and for all words."""

    terms: np.ndarray
    uses: np.ndarray
    all_uses: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame, folds: int, max_terms: int) -> "TermCounts":
        """Count terms in ``examples`` (``text``, ``label``, ``fold``), each word once per text.

        Of the terms associated with toxic texts, keep the ``max_terms`` with the highest toxic count.
        """
        spelling_cache = BoundedCache(
            lambda token: plain_spelling(token.decode(errors="replace"))
        )

        def extract_distinct_words(texts: Texts) -> pa.Array:
            word_sets = (
                {spelling_cache[token] for token in set(text.split())} for text in texts
            )
            words = [
                [word for word in word_set if 0 < len(word) <= _MAX_WORD_LENGTH]
                for word_set in word_sets
            ]
            return pa.array(words, pa.list_(pa.string()))

        count_cols = [f"uses_{cell}" for cell in range(2 * folds)]
        cell = (2 * F.col("fold") + F.col("label")).alias("cell")
        distinct_words = make_text_udf(extract_distinct_words, "array<string>")(
            "text"
        ).alias("own")
        tokenized_df = examples.select(cell, distinct_words)
        count_exprs = (
            F.count_if(F.col("cell") == n).alias(name)
            for n, name in enumerate(count_cols)
        )
        word_counts = (
            tokenized_df.select("cell", F.explode("own").alias("word"))
            .groupBy("word")
            .agg(*count_exprs)
        )

        # The empty stem "*" matches every word, so its row holds the totals.
        stems = (
            F.when(
                F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))
            )
            for n in (0, *STEM_LENGTHS)
        )
        terms_df = word_counts.withColumn(
            "term", F.explode(F.array_compact(F.array("word", *stems)))
        )
        term_counts = terms_df.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        clean, toxic = (sum(map(F.col, count_cols[label::2])) for label in (0, 1))
        candidates_df = term_counts.where(
            (F.col("term") == "*") | ((toxic >= 3) & (2 * toxic >= clean))
        )
        top_terms = (
            candidates_df.orderBy(toxic.desc(), "term").limit(max_terms + 1).toArrow()
        )
        counts = np.column_stack(
            [top_terms[name].to_numpy() for name in count_cols]
        ).reshape(-1, folds, 2)
        return cls(top_terms["term"].to_numpy()[1:], counts[1:], counts[:1].sum(axis=0))

    def lexicon(
        self, abusive_words: Iterable[str], without_fold: int | None = None
    ) -> Lexicon:
        """Build a lexicon from ``abusive_words`` and the counts, optionally excluding one fold."""
        fold_mask = np.arange(len(self.all_uses)) != without_fold
        clean, toxic = self.uses[:, fold_mask].sum(axis=1).T
        total_clean, total_toxic = self.all_uses[fold_mask].sum(axis=0) + 1
        base_rate = total_toxic / (total_clean + total_toxic)
        toxic_rate = (toxic + 1e-9) / (clean + toxic + 2e-9)
        llr = toxic * np.log(toxic_rate / base_rate) + clean * np.log(
            (1 - toxic_rate + 1e-12) / (1 - base_rate)
        )
        strong, weak = (
            frozenset(
                self.terms[(toxic_rate >= max(min_rate, base_rate)) & (llr >= min_llr)]
            )
            for min_rate, min_llr in (_STRONG, _WEAK)
        )
        return Lexicon(
            frozenset(map(plain_spelling, abusive_words)) - {""}, strong, weak
        )
