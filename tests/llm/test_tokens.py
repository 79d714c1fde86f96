"""Token counts match those that the tokenizer libraries produce on unsplit texts."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfstar.llm.jobs import TOKENIZER_FILE, token_counts
from shelfstar.llm.texts import Texts
from shelfstar.llm.tokens import _JsonEncoder, count_tokens
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    sort_rows,
    preserves_colliding_columns,
    read_stored_rows,
    with_colliding_columns,
)

WHITESPACE_CHARS = "      \n\n\t\x1c\x85\xa0\u2003\u2028\u3000"
TEXT_FRAGMENTS = [
    *"aZ7.,!é日のー。、，😀'▁",
    *WHITESPACE_CHARS,
    "'s",
    "<|endoftext|>",
    "<s>",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_token_counter(name: str):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_texts_preserves_token_counts(spark, name):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    rows = make_edge_case_rows() + list(enumerate(random_texts, 100))
    counts_df = count_tokens(
        documents(spark, rows), get_tokenizer_path(name), batch_bytes=5000
    )
    reference_counter = make_reference_token_counter(name)
    expected = [(row[0], reference_counter(row[1])) for row in rows]
    assert sort_rows(counts_df.select("doc_id", "n_tokens")) == sort_rows(expected)


def test_text_without_spaces_is_split_at_clause_boundaries():
    encoder = _JsonEncoder(Path(get_tokenizer_path(TOKENIZER_FILE)).read_bytes())
    assert (
        len(encoder.cuts(Texts.of(pa.array(["日本語の、長い文章。" * 1000])))) == 2000
    )


def test_job_counts_tokens_for_every_document(spark, sample_dir):
    reference_counter = make_reference_token_counter(TOKENIZER_FILE)
    expected = [
        (
            doc_id,
            len(text.encode()),
            n_tokens := reference_counter(text),
            n_tokens > 512,
        )
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert sort_rows(token_counts(spark, sample_dir)) == sort_rows(expected)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_colliding_columns(documents(spark, [(1, "two words")]))
    assert preserves_colliding_columns(
        count_tokens(docs_df, get_tokenizer_path(TOKENIZER_FILE)), ("n_tokens",)
    )
    assert (
        count_tokens(documents(spark, []), get_tokenizer_path(TOKENIZER_FILE)).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_file_type(spark):
    with pytest.raises(ValueError, match="tokenizer file"):
        count_tokens(documents(spark, []), "vocabulary.txt")
