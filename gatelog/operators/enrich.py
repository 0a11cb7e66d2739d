"""Load-time enrichment of parsed records: staff IDs, case normalization and lineage."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelog.functions.measures import all_not_null
from gatelog.functions.times import RUN_FOLDER_FORMAT
from gatelog.operators.lookup import join_lookup

# Proxy log columns that are normalized to lower or upper case.
_LOWER_CASE_COLUMNS = """
    x_exception_id cs_referer rs_content_type cs_uri_scheme cs_host cs_uri_path cs_uri_query
    cs_uri_extension cs_user_agent x_bluecoat_application_name x_bluecoat_application_operation
    cs_categories cs_auth_group
"""
_UPPER_CASE_COLUMNS = (
    "x_cs_auth_domain sc_filter_result sc_status s_action cs_method x_virus_id"
)
STANDARD_CASE_RULES = {
    **dict.fromkeys(_LOWER_CASE_COLUMNS.split(), "lower"),
    **dict.fromkeys(_UPPER_CASE_COLUMNS.split(), "upper"),
}

# The misspelling "uppper" is accepted because existing job settings contain it.
_CASE_FUNCTIONS = {"lower": F.lower, "upper": F.upper, "uppper": F.upper}


def parse_case_rules(text: str) -> dict[str, str]:
    """Parse and validate a setting like `cs_host:lower,cs_method:upper`."""
    pairs = (item.strip().partition(":") for item in text.split(",") if item.strip())
    rules = {column: rule for column, _, rule in pairs}
    validate_case_rules(rules)
    return rules


def validate_case_rules(rules: Mapping[str, str]) -> None:
    """Raise ValueError if a rule is not a supported case conversion."""
    for column, rule in rules.items():
        if rule not in _CASE_FUNCTIONS:
            raise ValueError(f"unknown case rule {rule!r} for column {column}")


def apply_case_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Normalize the case of values. Skip missing columns so one rule set works for all schemas."""
    validate_case_rules(rules)
    columns = set(df.columns)
    return df.withColumns(
        {
            name: _CASE_FUNCTIONS[rule](name)
            for name, rule in rules.items()
            if name in columns
        }
    )


def current_users(users: DataFrame) -> DataFrame:
    """Return `vid` and `vzeid` from each username's latest record, breaking ties by highest IDs."""
    latest = F.max(F.struct("updated_at", "vid", "vzeid")).alias("newest")
    latest_users = (
        users.filter(all_not_null("cs_username")).groupBy("cs_username").agg(latest)
    )
    return latest_users.select("cs_username", "newest.vid", "newest.vzeid")


def with_staff_ids(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add `vid` and `vzeid` by exact match on `cs_username`, without adding or dropping rows."""
    return join_lookup(df, current_users(users), ["cs_username"])


def latest_snapshot(directory: DataFrame) -> DataFrame:
    """Return the distinct rows of the latest staff directory snapshot."""
    latest_date = directory.agg(F.max("snapshot_date")).scalar()
    return directory.filter(F.col("snapshot_date") == latest_date).distinct()


def with_directory(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add `in_directory`, company, unit and manager by joining the latest snapshot on `vid`."""
    staff = latest_snapshot(directory).select(
        "vid",
        F.lit(True).alias("in_directory"),
        F.lower("company_name").alias("company_name"),
        "org_unit",
        "manager_vid",
    )
    joined = join_lookup(df, staff, ["vid"])
    return joined.withColumn("in_directory", F.isnotnull("in_directory"))


def raw_file_path(source: str) -> Column:
    """Build the path that identifies an enriched row's raw source file."""
    run_folder = F.date_format("run_date", RUN_FOLDER_FORMAT)
    return F.concat_ws(
        "/", F.lit(source), "site", F.lit("rawdata"), run_folder, "rel_path"
    )


def with_lineage(df: DataFrame, source: str, loaded_at: datetime) -> DataFrame:
    """Add `source`, `file_path`, `insert_datetime` and `uuid`.

    The `uuid` is a hash of the file path and line ID. It is therefore stable across task retries
    and reloads, while duplicate lines still get distinct values.
    """
    path = raw_file_path(source)
    return df.withColumns(
        {
            "source": F.lit(source),
            "file_path": path,
            "insert_datetime": F.lit(loaded_at),
            "uuid": F.md5(F.concat_ws(":", path, "line_id")),
        }
    )


def with_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any missing `columns` as null string columns."""
    existing = set(df.columns)
    return df.selectExpr(
        "*", *(f"string(NULL) AS {c}" for c in columns if c not in existing)
    )
