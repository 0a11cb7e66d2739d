import os
import random

import pytest
from tokenizers import Tokenizer

from gatelog.llm.token_counts import (
    DEFAULT_TOKENIZER,
    count_tokens,
    document_token_counts,
    count_bpe_tokens,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0　..,,_'!aeé日🙂٣½࢏́",
    *("'s", "'ll", "'S", "the", "ing", "12", "...", "<|endoftext|>", "<|end"),
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def compute_reference_counts(tokenizer_file, texts):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    return [(len(text.encode()), len(tokens)) for text, tokens in zip(texts, encodings)]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_bpe_tokens("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 3
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert count_bpe_tokens("", {}) == 0


def test_edge_case_counts_match_tokenizers_library(spark, tokenizer_file):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=n % 30)) for n in range(5000)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [{"doc_id": None, "text": text} for text in texts])
    )
    counts_df = count_tokens(docs_df, tokenizer_file).select("n_bytes", "n_tokens")
    assert counts_df.collect() == compute_reference_counts(tokenizer_file, texts)


def test_sample_data_counts_match_tokenizers_library(
    spark, sample_tables, tokenizer_file
):
    texts = collect_by_doc_id(
        spark.read.parquet(f"{sample_tables}/documents.parquet"), "text"
    )
    expected = [
        (*counts, counts[1] > 512)
        for counts in compute_reference_counts(tokenizer_file, texts.values())
    ]
    counts_df = document_token_counts(spark, sample_tables)
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens", "over_limit") == dict(
        zip(texts, expected)
    )


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark, tokenizer_file):
    assert count_tokens(create_documents_df(spark, []), tokenizer_file).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
