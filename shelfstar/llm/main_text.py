"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

Words have positive scores and tags negative ones, and one linear scan finds the contiguous region
with the highest total (Pasternack and Roth, "Extracting article text from the web with maximum
subsequence segmentation", 2009). A token's weight is based on how often tokens of its class belong
to the article in labelled pages. Its class combines its kind with whether it lies in the element
marked up as the article or, as a fallback, in the element with the most paragraphs.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.frames import bounded_sample, make_text_udf, text_or_empty
from shelfstar.llm.page_tokens import PageTokens, Token
from shelfstar.llm.texts import Texts

TokenClass = tuple[str, str, str]

# Penalty for a tag that never occurs in articles, relative to a score of 1 for a word that always does.
TAG_COST = 4.0
# Minimum score for a region to count as an article.
MIN_SCORE = 0.5

# Prior probability that a token belongs to the article, and the prior's pseudocount in tokens.
_ZONE_PRIORS = {"marked": 0.99, "guessed": 0.97, "not marked": 0.01, "not guessed": 0.1}
_LINK_DISCOUNT = 0.01
_PRIOR_TOKENS = 200
_TOKEN_KINDS = ("headline", "prose", "item", "layout", "link", "inline", "furniture")


def find_max_subarray(scores: Iterable[float]) -> tuple[float, slice]:
    """Return the maximum subarray's sum and slice. Ties go to the earliest subarray."""
    best_sum = 0.0
    best_slice = slice(0, 0)
    current_sum = 0.0
    start = 0
    for index, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, index
        current_sum += score
        if current_sum > best_sum:
            best_sum = current_sum
            best_slice = slice(start, index + 1)
    return best_sum, best_slice


@dataclass(frozen=True)
class Extractor:
    """Main-text extractor with one weight per (``word`` or ``tag``, zone, kind) token class."""

    weights: Mapping[TokenClass, float]

    @classmethod
    def from_counts(cls, counts: Mapping[TokenClass, tuple[int, int]]) -> "Extractor":
        """Build an extractor from the (in-article, total) token counts of each class."""
        weights = {}
        for zone in _ZONE_PRIORS:
            for kind in _TOKEN_KINDS:
                for form in ("word", "tag"):
                    in_article, total = counts.get((form, zone, kind), (0, 0))
                    prior_count = _PRIOR_TOKENS * _get_prior_probability(zone, kind)
                    prob = (in_article + prior_count) / (total + _PRIOR_TOKENS)
                    weights[form, zone, kind] = (
                        prob if form == "word" else TAG_COST * (prob - 1)
                    )
        return cls(weights)

    def extract(self, pages_df: DataFrame, html: str = "html") -> DataFrame:
        """Add a ``text`` column with each page's :meth:`main_text`, empty for null or empty pages."""

        def extract_batch(texts: Texts) -> pa.Array:
            main_texts = [
                self.main_text(text.decode(errors="replace")) for text in texts
            ]
            return pa.array(main_texts, pa.string())

        return pages_df.withColumn(
            "text", make_text_udf(extract_batch, "string")(text_or_empty(html))
        )

    def main_text(self, html: str) -> str:
        """Return the text blocks of the highest-scoring region, one per line.

        Character references are decoded and whitespace is collapsed.
        """
        page = PageTokens.of(html)
        classified_tokens = zip(_classify_tokens(page), page.tokens, strict=True)
        scores = (
            self.weights[token_class] * (token.words or 1)
            for token_class, token in classified_tokens
        )
        score, region = find_max_subarray(scores)
        return _join_token_text(page.tokens[region]) if score >= MIN_SCORE else ""


def fit_extractor(
    labelled_df: DataFrame, *, html: str = "html", article: str = "article"
) -> Extractor:
    """Fit the weights on all pages with a non-null ``article`` label (one text block per line).

    Each page is also parsed with its semantic hints ignored. With no pages, only the priors apply.
    """

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for page_html, article_text in zip(
                *batch.to_pydict().values(), strict=True
            ):
                counts.update(
                    _count_token_classes(PageTokens.of(page_html), article_text)
                )
                counts.update(
                    _count_token_classes(
                        PageTokens(page_html, blind=True), article_text
                    )
                )
        if counts:
            columns = zip(
                *((*key, token_count) for key, token_count in counts.items()),
                strict=True,
            )
            yield pa.record_batch(
                list(map(list, columns)), [*keys, "in_article", "tokens"]
            )

    keys = ["form", "zone", "kind"]
    pairs_df = labelled_df.select(
        text_or_empty(html).alias("html"), F.col(article).alias("article")
    )
    schema = "form string, zone string, kind string, in_article boolean, tokens long"
    in_article = F.sum(F.col("tokens") * F.col("in_article").cast("int"))
    totals_df = (
        pairs_df.dropna()
        .mapInArrow(count_tokens, schema)
        .groupBy(*keys)
        .agg(in_article, F.sum("tokens"))
    )
    return Extractor.from_counts({row[:3]: row[3:] for row in totals_df.collect()})


def build_weak_labels(
    pages_df: DataFrame, *, html: str = "html", max_pages: int = 2000
) -> DataFrame:
    """Return ``html`` and a weak ``article`` label for a sample of up to ``max_pages`` unlabelled pages.

    The label is the text of the page's ``article`` element, without leading or trailing links.
    Pages without that element get a null label.
    """

    def label_batch(texts: Texts) -> pa.Array:
        parsed_pages = (PageTokens.of(text.decode(errors="replace")) for text in texts)
        return pa.array(map(_extract_article_element_text, parsed_pages), pa.string())

    sample_df = bounded_sample(
        pages_df.select(text_or_empty(html).alias("html")), max_pages
    )
    return sample_df.select(
        "html", make_text_udf(label_batch, "string")("html").alias("article")
    )


def _get_prior_probability(zone: str, kind: str) -> float:
    if kind == "headline":
        return max(_ZONE_PRIORS[zone], 0.9)
    return _ZONE_PRIORS[zone] * (_LINK_DISCOUNT if kind == "link" else 1)


def _classify_tokens(page: PageTokens) -> list[TokenClass]:
    marked = page.marked()
    zone = "marked" if marked else "guessed"
    article_range = range(marked.first, marked.end) if marked else page.guessed().core()
    zones = (f"not {zone}", zone)
    return [
        ("word" if token.words else "tag", zones[index in article_range], token.kind)
        for index, token in enumerate(page.tokens)
    ]


def _join_token_text(tokens: Sequence[Token]) -> str:
    return "\n".join(token.text for token in tokens if token.words)


def _extract_article_element_text(page: PageTokens) -> str | None:
    marked = page.marked()
    if not marked or marked.name != "article":
        return None
    tokens = page.tokens[marked.first : marked.end]
    text_indices = [
        index
        for index, token in enumerate(tokens)
        if token.words and token.kind != "link"
    ]
    return (
        _join_token_text(tokens[text_indices[0] : text_indices[-1] + 1])
        if text_indices
        else None
    )


def _count_token_classes(page: PageTokens, article: str) -> Counter:
    """Count tokens by class and by whether they lie in the region that best matches the label.

    The region includes the opening tags of its first block and the closing tags of its last.
    """
    lines = {" ".join(line.split()) for line in article.split("\n")}
    scores = [
        token.words if token.text in lines else -token.words for token in page.tokens
    ]
    classes = _classify_tokens(page)
    counts = Counter()
    biases = (1e-6 * (_ZONE_PRIORS[zone] - 0.5) for _, zone, _ in classes)
    _, region = find_max_subarray(
        score or bias for score, bias in zip(scores, biases, strict=True)
    )
    for index, token_class in enumerate(classes):
        counts[*token_class, region.start <= index < region.stop] += (
            page.tokens[index].words or 1
        )
    return counts
