import math
import random
from collections import Counter, defaultdict

import pytest

from gatelog.llm.sharding import assign_shards, document_shards, order_by_shard
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def assert_shards_balanced(rows, num_shards):
    shards = group_by_shard(rows)
    mean_size = sum(row.size for row in rows) / num_shards
    tolerance = max(0.02 * mean_size, *(row.size for row in rows))
    assert sorted(shards) == list(range(num_shards))
    assert all(
        abs(sum(row.size for row in shard_rows) - mean_size) <= tolerance
        for shard_rows in shards.values()
    )


def test_balances_sample_data_and_colocates_identical_texts(spark, sample_tables):
    sharded_df = document_shards(spark, sample_tables)
    assert "Python" not in get_physical_plan(sharded_df)
    rows = sharded_df.collect()
    assert len(rows) == len({row.doc_id for row in rows}) == 1000
    assert_shards_balanced(rows, 24)
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )


def test_partitions_grid_into_equal_squares_of_target_size(spark):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id",
        "lpad(id, 8, '0') AS text",
        "id % 32 AS x",
        "id div 32 AS y",
        "7 AS flat",
    )
    shards = group_by_shard(
        assign_shards(grid_df, ["flat", "x", "y"], target_bytes=64 * 16).collect()
    )
    assert len(shards) == 16
    assert all(
        len({(row.x // 8, row.y // 8) for row in shard_rows}) == 1
        for shard_rows in shards.values()
    )


def test_splits_hot_key_regardless_of_input_partitioning(spark):
    rng = random.Random(0)
    texts = [
        generate_text(n, rng.randint(1, 60)) if n % 3 else generate_text("hot", 40)
        for n in range(1500)
    ]
    docs_df = create_documents_df(
        spark, [{"text": text, "source": "same"} for text in texts]
    )
    rows = assign_shards(docs_df, ["source"], shards=7).collect()
    assert_shards_balanced(rows, 7)
    assert sorted(rows) == sorted(
        assign_shards(docs_df.repartition(3), ["source"], shards=7).collect()
    )


def test_assigns_slots_and_writes_all_edge_case_rows(spark, tmp_path):
    rows = [
        *EDGE_CASE_TEXTS,
        *[{"doc_id": None, "text": "twin", "lang": "en", "n_chars": 4}] * 3,
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    sharded_df = assign_shards(
        docs_df, ["lang", "source", docs_df["doc_id"] * math.inf], shards=5
    )
    assert (
        sharded_df.columns[-3:] == ["size", "shard", "slot"]
        and "Shard" not in sharded_df.columns
    )
    order_by_shard(sharded_df, 5).write.partitionBy("shard").parquet(
        str(tmp_path / "shards")
    )
    output_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((r.doc_id, r.text, r.key) for r in output_rows) == Counter(
        (r.doc_id, r.text, "extra") for r in docs_df.collect()
    )
    assert all(row.size == len((row.text or "").encode()) + 8 for row in output_rows)
    assert set(group_by_shard(output_rows)) <= set(range(5))
    shard_slots = order_by_shard(sharded_df, 5).select("shard", "slot").collect()
    assert shard_slots == sorted(shard_slots)


def test_handles_empty_input_and_rejects_invalid_shard_count(spark):
    assert (
        assign_shards(create_documents_df(spark, []), ["n_chars"], shards=2).collect()
        == []
    )
    with pytest.raises(ValueError):
        assign_shards(create_documents_df(spark, []), ["n_chars"], shards=0)
