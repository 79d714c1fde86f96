"""Synthetic training data for the PII tagger, for corpora without labelled spans.

Synthetic identifiers in many formats and non-PII hard negatives are injected into excerpts of the
corpus itself, so the tagger learns both what to detect and what the corpus's normal text is like.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.frames import (
    bounded_sample,
    sample_excerpt,
    make_text_udf,
    text_or_empty,
)
from shelfstar.llm.identifiers import PII_TYPES, find_verified_spans
from shelfstar.llm.texts import Texts

# In a template, # is a random digit; the other placeholders are defined in _PLACEHOLDERS.
PII_TEMPLATES = {
    "email": (
        "{w}@{w}.{tld}",
        "{w}.{w}@{w}.{tld}",
        "{w}{n}@{w}.{w}.{tld}",
        "{w}_{w}@{w}-{w}.{tld}",
        "{w}.{n}@{w}{n}.{w}.{tld}",
        "{w} [at] {w} [dot] {tld}",
        "{w}.{w}(at){w}.{tld}",
        "{w}[at]{w}[dot]{tld}",
        "{w} (at) {w} (dot) {tld}",
    ),
    "ip": (
        "{b}.{b}.{b}.{b}",
        "10.{n}.{n}.{b}",
        "192.168.#.{b}",
        "{b}[.]{b}[.]{b}[.]{b}",
        "{x}:{x}:{x}:{x}:{x}:{x}:{x}:{x}",
        "2001:{x}:{x}::{x}",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "+## # ## ## ## ##",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
}
NON_PII_TEMPLATES = (
    "{n}",
    "####",
    "#####",
    "#######",
    "{n}.{n}",
    "{n}.{n}.",
    "{n}.{n}.{n}",
    "v#.{n}.#",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "####-####",
    "{b}-{b}",
    "${b}.##",
    "{n},###,###",
    "{n}%",
    "+{n}",
    "({b})",
    "(####)",
    "[{n}]",
    "{n} {n} {n}",
    "#.######",
    "{w}{n}",
    "{w}-####",
    "@{w}",
    "{w}.{w}",
    "www.{w}.{tld}",
    "{w} at {w}",
    "https://{w}.{tld}/{w}/####",
    "({w})",
    "[{w}]",
    "{w}_{w}",
    "{x}{x}",
    '"{x}{x}{x}{x}{x}{x}{x}{x}"',
    "{p}",
    "{w}{p}{p}",
    "{p}{w}{p}",
    "{w}{w}{w}{w}{w}{w}",
)

_PLACEHOLDERS = {
    "w": lambda rng: _word(rng),
    "n": lambda rng: str(int(10 ** rng.uniform(0, 2))),
    "b": lambda rng: str(rng.randrange(256)),
    "x": lambda rng: f"{rng.getrandbits(16):04x}",
    "p": lambda rng: rng.choice(string.punctuation + "\t\né"),
    "tld": lambda rng: rng.choice(("com", "org", "net", "edu", "de", "fr", "es", "io")),
}
_LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_EXCERPT_CHARACTERS = 200


def generate_synthetic_examples(
    docs: DataFrame,
    *,
    text: str = "text",
    excerpts: int = 1000,
    variants: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Generate ``variants`` examples (``text``, ``spans``) each for up to ``excerpts`` excerpts."""
    excerpts_df = docs.select(
        sample_excerpt(text_or_empty(text), _EXCERPT_CHARACTERS).alias("text")
    )
    variant = F.explode(F.sequence(F.lit(1), F.lit(variants))).alias("variant")
    variants_df = bounded_sample(excerpts_df, excerpts, seed=seed).select(
        "text", variant
    )

    def inject_batch(texts: Texts) -> pa.Array:
        examples = [
            _inject_synthetic_pii(
                content.decode(errors="replace").partition(" ")[2],
                random.Random(content),
            )
            for content in texts
        ]
        return pa.array(
            examples,
            pa.struct([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))]),
        )

    seeded_text = F.format_string(f"{seed}.%d %s", "variant", "text")
    return variants_df.select(
        make_text_udf(inject_batch, _LABELLED_SCHEMA)(seeded_text).alias("made")
    ).select("made.*")


def fill_template(template: str, rng: random.Random) -> str:
    """Replace each placeholder in ``template`` with a random value."""

    def fill_placeholder(match: re.Match) -> str:
        return _PLACEHOLDERS[match[1]](rng) if match[1] else rng.choice(string.digits)

    return re.sub(r"#|\{(\w+)\}", fill_placeholder, template)


def _word(rng: random.Random) -> str:
    word = "".join(
        rng.choices(string.ascii_lowercase + "aeinorst", k=rng.randint(2, 9))
    )
    return word.capitalize() if rng.random() < 0.1 else word


def _inject_synthetic_pii(
    excerpt: str, rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    """Remove verified PII, then insert synthetic PII and hard negatives between the words.

    Returns the new text and the spans of the inserted PII.
    """
    for span in reversed(find_verified_spans(excerpt)):
        excerpt = excerpt[: span.start] + excerpt[span.end :]
    words = [(word, None) for word in excerpt.split(" ")]
    for kind in rng.choices(
        [*PII_TYPES, *[None] * len(PII_TYPES)], k=rng.randint(0, 9)
    ):
        value = fill_template(
            rng.choice(PII_TEMPLATES.get(kind, NON_PII_TEMPLATES)), rng
        )
        value = value.upper() if rng.random() < 0.08 else value
        words.insert(rng.randint(0, len(words)), (value, kind))

    text, spans = "", []
    for word, kind in words:
        prefix, suffix = "", ""
        if rng.random() < (0.3 if kind else 0.03):
            prefix, suffix = rng.choice(
                ["()", "<>", '""', *(("", mark) for mark in "..,,;:!*")]
            )
        text += rng.choice(" " * 15 + "\n") * bool(text) + prefix
        if kind:
            spans.append((kind, len(text), len(text) + len(word)))
        text += word + suffix
    return text, spans
