"""Schema definitions for the enriched log and the daily rollup."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Enriched columns in file order: populated columns first, then spares reserved for future use.
POPULATED_COLUMNS = tuple("""
    cs_username vid time_taken c_ip x_cs_auth_domain x_auth_credential_type s_supplier_name
    s_supplier_ip s_supplier_country s_supplier_failures x_exception_id sc_filter_result
    cs_referer sc_status s_action cs_method rs_content_type cs_uri_scheme cs_host cs_uri_port
    cs_uri_path cs_uri_query cs_uri_extension cs_user_agent s_ip sc_bytes cs_bytes x_virus_id
    x_bluecoat_application_name x_bluecoat_application_operation cs_threat_risk
    x_bluecoat_transaction_uuid x_icap_reqmod_header x_icap_respmod_header r_ip file_path
    insert_datetime source cs_categories cs_auth_group event_datetime site datetime vzeid uuid
    """.split())
SPARE_COLUMNS = (*(f"c{n}" for n in range(17)), *(f"m{n}" for n in range(1, 7)))
ENRICHED_COLUMNS = POPULATED_COLUMNS + SPARE_COLUMNS

# The legacy load reserved only nine spare columns.
LEGACY_SPARE_COLUMNS = (*(f"c{n}" for n in range(6)), *(f"m{n}" for n in range(1, 4)))
LEGACY_ENRICHED_COLUMNS = POPULATED_COLUMNS + LEGACY_SPARE_COLUMNS

BYTE_COLUMNS = ("sc_bytes", "cs_bytes")
MEASURES = ("cnt", *BYTE_COLUMNS)
_REQUEST_COLUMNS = POPULATED_COLUMNS[: POPULATED_COLUMNS.index("r_ip") + 1]
DIMENSIONS = (
    *(c for c in _REQUEST_COLUMNS if c not in ("cs_method", *BYTE_COLUMNS)),
    "site",
)
ROLLUP_KEY = ("event_date", *DIMENSIONS)
ROLLUP_COLUMNS = ROLLUP_KEY + MEASURES

# A run is one site's daily batch. Each raw line includes the key of its source file.
RUN_KEY = ("run_date", "site")
FILE_KEY = ("site", "run_date", "rel_path")
LINE_COLUMNS = ("line_id", *FILE_KEY, "raw_line")

_COLUMNS_BY_TYPE = {
    DateType(): "run_date event_date snapshot_date built_by",
    TimestampType(): """
        datetime event_datetime insert_datetime updated_at modified_at fetched_at first_seen
        last_seen window_start hit_time followup_time
    """,
    LongType(): """
        line_id dump_id batch cnt denied version_count line_count sc_bytes cs_bytes size_bytes
        sent_bytes part source_bytes
    """,
    IntegerType(): "http_status fields_found fields_expected",
    ArrayType(StringType()): "new_schema magic_space sites field_names",
}
_TYPES = {
    name: dtype for dtype, names in _COLUMNS_BY_TYPE.items() for name in names.split()
}


def column_type(name: str) -> DataType:
    """Return a column's data type, which is the same in every table and defaults to string."""
    return _TYPES.get(name, StringType())


def schema_of(names: Iterable[str]) -> StructType:
    """Build a schema from the given column names."""
    return StructType([StructField(name, column_type(name)) for name in names])
