"""Pipeline that transforms raw documents into sharded training data.

Each stage consumes the output of the previous one. Null texts are treated as empty and rejected by
the quality rules. Near-deduplication also drops rows with a null `doc_id` and keeps one row per ID.
Empty input yields empty output. Extra columns pass through unless sharding overwrites them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.llm.corpus import read_corpus_table
from gatelog.llm.decontamination import drop_contaminated
from gatelog.llm.mixing import mix_sources, assign_cyclic_weights
from gatelog.llm.near_dedup import drop_near_duplicates
from gatelog.llm.quality_rules import drop_rejected
from gatelog.llm.sharding import assign_shards, order_by_shard
from gatelog.session import materialize

SHARDS = 24


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the standard quality rules."""
    return drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights of 5, 2, 1, using each document at most three times."""
    return mix_sources(docs, assign_cyclic_weights(docs))


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard all rows, including duplicates, clustering by language, source and length."""
    sharded_df = assign_shards(docs, ["lang", "source", F.log1p("n_chars")], SHARDS)
    return order_by_shard(sharded_df, SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
