"""Storage layout of the data lake.

    SOURCE/SITE/rawdata/yyyy/MM/dd/landing-N/          copies of the delivered files
    SOURCE/SITE/enriched/yyyy/MM/dd/date=MM-dd-yyyy/   enriched TSV, for downstream systems
    SOURCE/SITE/enriched/keyed/yyyy/MM/dd/             the same lines, for the keyed load
    tables/SOURCE/log/                                 the enriched log as Parquet
    tables/SOURCE/{addresses,quarantine,delta,rollup}/

Indexing reads the Parquet log because TSV values cannot contain tabs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from gatelog.operators.buckets import DailyRowCounts, use_small_splits
from gatelog.schema import (
    ENRICHED_COLUMNS,
    LINE_COLUMNS,
    ROLLUP_COLUMNS,
    RUN_KEY,
    schema_of,
)
from gatelog.sinks.table import Table
from gatelog.sinks.zone import Run, TextZone
from gatelog.sources.tables import read_table

QUARANTINE_COLUMNS = (*LINE_COLUMNS, "reason", "fields_found", "fields_expected")
ADDRESS_KEY = ("site", "run_date", "event_date", "c_ip", "cs_username")

# Log row counts by run and event date.
RunSizes = dict[Run, DailyRowCounts]


@dataclass(frozen=True)
class Lake:
    """The zones and tables of one log source, with `columns` as its enriched columns.

    If `numbered` is true, the log also stores each record's `line_id`.
    """

    spark: SparkSession
    root: str
    source: str = "proxy"
    columns: Sequence[str] = ENRICHED_COLUMNS
    numbered: bool = False

    @property
    def raw(self) -> TextZone:
        """Copies of the delivered files."""
        return self._zone("rawdata")

    @property
    def streamed_raw(self) -> TextZone:
        """Raw zone for the streaming load, where each file is landed only once."""
        return self._zone("streamed")

    @property
    def enriched(self) -> TextZone:
        """Enriched TSV, partitioned by date."""
        return self._zone("enriched")

    @property
    def keyed_copy(self) -> TextZone:
        """Enriched TSV staged for the keyed load."""
        return self._zone("enriched/keyed")

    @property
    def log(self) -> Table:
        """The enriched log."""
        return self._table("log", self._log_columns, (*RUN_KEY, "event_date"))

    @property
    def delta(self) -> Table:
        """Late-arriving rows moved out of the log."""
        return self._table("delta", self._log_columns, ("event_date", *RUN_KEY))

    @property
    def addresses(self) -> Table:
        """Activity by client IP and username."""
        return self._table(
            "addresses", (*ADDRESS_KEY, "first_seen", "last_seen", "cnt"), RUN_KEY
        )

    @property
    def quarantine(self) -> Table:
        """Raw lines that could not be loaded or have no valid timestamp."""
        return self._table("quarantine", QUARANTINE_COLUMNS, RUN_KEY)

    @property
    def store(self) -> Table:
        """The daily rollup."""
        return rollup_table(self.spark, self.table_path("rollup"))

    def table_path(self, name: str) -> str:
        """Return the path of the named table for this source."""
        return f"{self.root}/tables/{self.source}/{name}"

    @property
    def _log_columns(self) -> tuple[str, ...]:
        return (
            "run_date",
            "event_date",
            *self.columns,
            *(["line_id"] if self.numbered else []),
        )

    def _zone(self, area: str) -> TextZone:
        return TextZone(self.spark, f"{self.root}/{self.source}", area)

    def _table(
        self, name: str, columns: Sequence[str], partition_by: Sequence[str]
    ) -> Table:
        return Table(
            self.spark, self.table_path(name), schema_of(columns), partition_by
        )


def rollup_table(spark: SparkSession, path: str, *extra_columns: str) -> Table:
    """Return a rollup table partitioned by event date."""
    return Table(
        spark, path, schema_of((*ROLLUP_COLUMNS, *extra_columns)), ["event_date"]
    )


def import_store(store: Table, tables_dir: str) -> Table:
    """Copy the read-only `rollup_store` input table into `store` so that jobs can modify it."""
    # Input split size limits how finely a large date partition can be divided among write tasks.
    with use_small_splits(store.spark):
        store.replace(read_table(store.spark, tables_dir, "rollup_store"))
    return store
