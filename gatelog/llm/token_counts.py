"""Count byte-level BPE tokens without building the token sequences."""

import json
import os
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from gatelog.llm.corpus import Columns, map_batches, read_corpus_table, select_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Split text before a space that precedes a word, and between a word and a period or comma. No token
# crosses these boundaries, so chunks can be counted independently, and most of them recur.
_CHUNK = re.compile(r".(?:[^ .,]+| (?!\S)|(?<![^\W_])[.,])*+", re.DOTALL)
_MEMO_ENTRIES, _MEMO_CHUNK_CHARS = 2**20, 32

MergeRanks = dict[tuple[str, str], int]


def document_token_counts(
    spark: SparkSession,
    tables_dir: str,
    tokenizer_file: str | None = None,
    max_tokens: int = 512,
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those exceeding `max_tokens`."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    counts = count_tokens(read_corpus_table(spark, tables_dir), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row.

    `tokenizer_file` must contain a byte-level BPE in the `tokenizers` library format. It is read on
    the driver, and only its merges are broadcast. A special token's string in a text counts as one
    token, and no special tokens are added.

    Null and empty texts count as 0. Rows are counted independently, regardless of `doc_id`. Other
    columns are ignored.
    """
    ranks, special_pattern = _read_tokenizer(tokenizer_file)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    class TokenCountCache(dict):
        def __missing__(self, chunk: str) -> int:
            pieces = pre_tokenizer.pre_tokenize_str(chunk)
            num_tokens = sum(
                [count_bpe_tokens(piece, broadcast_ranks.value) for piece, _ in pieces]
            )
            if len(self) < _MEMO_ENTRIES and len(chunk) <= _MEMO_CHUNK_CHARS:
                self[chunk] = num_tokens
            return num_tokens

    cache = TokenCountCache()

    def count_text_tokens(text: str) -> int:
        parts = special_pattern.split(text)
        num_regular_tokens = sum(
            sum(map(cache.__getitem__, _CHUNK.findall(part))) for part in parts
        )
        return num_regular_tokens + len(parts) - 1

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": [count_text_tokens(text) for text in batch["text"].to_pylist()],
        }

    return map_batches(
        select_texts(docs), count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


def count_bpe_tokens(piece: str, ranks: MergeRanks) -> int:
    """Count the tokens in a piece: one symbol per character, minus the number of merges applied.

    The symbols form a doubly linked list, and a heap orders adjacent pairs by rank and then by
    position. Entries made stale by a merge stay in the heap and are skipped when popped.
    """
    get_rank = ranks.get
    heap = [
        (rank, i)
        for i, rank in enumerate(map(get_rank, pairwise(piece)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing empty symbol is a sentinel for both ends of the list.
    symbols = [*piece, ""]
    prev_index = list(range(-1, len(piece)))
    next_index = list(range(1, len(piece) + 1))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return len(piece) - num_merges


def _read_tokenizer(path: str) -> tuple[MergeRanks, re.Pattern]:
    """Load a tokenizer file and return its merge ranks and a regex matching its special tokens."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "ignore_merges", "end_of_word_suffix")),
        model.get("continuing_subword_prefix"),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    special_pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
    return {tuple(pair): rank for rank, pair in enumerate(pairs)}, special_pattern
