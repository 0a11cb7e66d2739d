"""Referer URL parsing and analyses of the host referral graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.measures import is_virus_hit, all_not_null, row_count
from gatelog.functions.urls import url_host, parse_url_components
from gatelog.operators.columns import with_column_once
from gatelog.operators.graph import nearest_target, page_rank
from gatelog.sources.tables import read_enriched_log


def referer_url_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each referer and parse it into scheme, host, port, path, query and extension."""
    referers = (
        read_enriched_log(spark, tables_dir, "cs_referer")
        .groupBy("cs_referer")
        .agg(row_count())
    )
    url_components = parse_url_components("cs_referer")
    return referers.withColumns(
        {"is_url": url_components["url_host"].isNotNull(), **url_components}
    )


def referer_host_rank(
    spark: SparkSession, tables_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute PageRank on the referral graph to distinguish established hosts from obscure ones."""
    ranks = page_rank(
        build_referral_edges(read_enriched_log(spark, tables_dir)), iterations
    )
    return ranks.withColumnRenamed("node", "host")


def virus_referral_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find hosts with a referral path to a host that served a virus, and the shortest distance."""
    log = read_enriched_log(spark, tables_dir, "cs_host")
    infected_hosts = log.filter(is_virus_hit()).select(F.lower("cs_host").alias("node"))
    return nearest_target(build_referral_edges(log), infected_hosts).toDF(
        "host", "hops", "virus_host"
    )


def build_referral_edges(log: DataFrame) -> DataFrame:
    """Build edges from referring host to requested host, lowercased and excluding self-loops."""
    referrals = log.filter(all_not_null("cs_referer", "cs_host"))
    referrals = with_column_once(referrals, "src", F.lower(url_host("cs_referer")))
    return referrals.select("src", F.lower("cs_host").alias("dst")).filter("src != dst")
