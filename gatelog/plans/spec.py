"""Rollups defined by declarative specs."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatelog.functions.measures import all_not_null, total
from gatelog.functions.paths import without_scheme
from gatelog.functions.text import matches_pattern, number
from gatelog.functions.times import tsv_time
from gatelog.operators.columns import with_column_once
from gatelog.session import new_work_folder
from gatelog.sinks.table import Table
from gatelog.sources.specs import RollupSpec, collect_valid_specs
from gatelog.sources.tables import read_table, read_text_table
from gatelog.sources.tsv import read_tsv_lines, split_tsv

SPEC_ROLLUP_SCHEMA = """
    data_source string, spec_name string, event_date date, bucket_start timestamp,
    dimension_names array<string>, dimension_values array<string>, totals map<string, bigint>
"""


def spec_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every valid rollup spec on the enriched lines; return one row per group and metric."""
    specs = collect_valid_specs(read_table(spark, tables_dir, "index_specs"))
    store = spec_store(spark, new_work_folder(spark, "spec-rollups"))
    index_lines(read_text_table(spark, tables_dir, "enriched_lines"), specs, store)
    return store.read().select(
        "spec_name",
        "bucket_start",
        F.array_join("dimension_values", "\t").alias("dim_values"),
        F.explode("totals").alias("metric", "total"),
    )


def index_files(spec: RollupSpec, store: Table) -> None:
    """Run one spec on its input paths, which may include a filesystem URI scheme."""
    lines = read_tsv_lines(store.spark, spec.paths)
    normalized_spec = replace(spec, paths=tuple(map(without_scheme, spec.paths)))
    index_lines(lines, [normalized_spec], store)


def index_lines(lines: DataFrame, specs: Sequence[RollupSpec], store: Table) -> None:
    """Write the rollups for `specs`, using one pass per distinct `rows_per_file` value."""
    for rows_per_file in sorted({spec.rows_per_file for spec in specs}):
        spec_batch = [spec for spec in specs if spec.rows_per_file == rows_per_file]
        store.replace(roll_up_by_specs(lines, spec_batch), rows_per_file=rows_per_file)


def spec_store(spark: SparkSession, path: str) -> Table:
    """Return the spec rollup table, partitioned by data source, spec name and event date."""
    schema = StructType.fromDDL(SPEC_ROLLUP_SCHEMA)
    return Table(spark, path, schema, ["data_source", "spec_name", "event_date"])


def roll_up_by_specs(lines: DataFrame, specs: Sequence[RollupSpec]) -> DataFrame:
    """Aggregate (`tsv_path`, `raw_line`) rows for one or more specs in one scan and one shuffle."""
    entries = F.array(*(_build_rollup_entry(spec) for spec in specs))
    matches = split_tsv(lines).select(F.posexplode(entries).alias("spec_no", "entry"))
    matches = matches.filter(F.isnotnull("entry")).select("spec_no", "entry.*")
    bucket_start = F.call_function("date_trunc", F.col("granularity"), tsv_time("time"))
    matches = with_column_once(matches, "bucket_start", bucket_start).filter(
        all_not_null("bucket_start")
    )

    metric_count = max(len(spec.metrics) for spec in specs)
    sums = F.array(*(total(F.get("amounts", i)) for i in range(metric_count))).cast(
        "array<bigint>"
    )
    groups = matches.groupBy("spec_no", "bucket_start", "dimension_values").agg(
        sums.alias("sums")
    )

    def get_spec_value(values: Sequence[Column]) -> Column:
        return F.get(F.array(*values), "spec_no")

    metric_names = get_spec_value(
        [_string_array([metric.name for metric in spec.metrics]) for spec in specs]
    )
    return groups.select(
        get_spec_value([F.lit(spec.data_source) for spec in specs]).alias(
            "data_source"
        ),
        get_spec_value([F.lit(spec.name) for spec in specs]).alias("spec_name"),
        F.to_date("bucket_start").alias("event_date"),
        "bucket_start",
        get_spec_value([_string_array(spec.dimensions) for spec in specs]).alias(
            "dimension_names"
        ),
        "dimension_values",
        F.map_from_arrays(
            metric_names, F.slice("sums", 1, F.array_size(metric_names))
        ).alias("totals"),
    )


def _build_rollup_entry(spec: RollupSpec) -> Column:
    """Build a line's rollup input struct, or null if the line does not match the spec."""

    def get_field(name: str) -> Column:
        return F.get("fields", spec.columns.index(name))

    # TSV timestamps sort lexicographically, so parsing is deferred until after filtering.
    event_time = get_field(spec.time_column)
    in_intervals = [
        (event_time >= str(start)) & (event_time < str(end))
        for start, end in spec.intervals
    ]
    matches_spec = (
        (F.col("fields_found") == len(spec.columns))
        & matches_pattern("tsv_path", spec.path_pattern)
        & reduce(or_, in_intervals, F.lit(False))
    )
    metric_values = [
        F.lit(1) if m.field is None else number(get_field(m.field))
        for m in spec.metrics
    ]
    entry = F.struct(
        event_time.alias("time"),
        F.lit(spec.granularity).alias("granularity"),
        F.array(*map(get_field, spec.dimensions))
        .cast("array<string>")
        .alias("dimension_values"),
        F.array(*metric_values).cast("array<bigint>").alias("amounts"),
    )
    return F.when(matches_spec, entry)


def _string_array(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")
