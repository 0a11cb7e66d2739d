"""Plain text files in the data lake's `SITE/AREA/yyyy/MM/dd` run folders."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gatelog.files import Folder
from gatelog.functions.paths import escape_name, to_folder_name, unescape_name
from gatelog.session import prepare_session
from gatelog.sinks.swap import FolderSwap, complete_pending_swap, get_pending_targets


class Run(NamedTuple):
    """One site's delivery for a single date."""

    run_date: date
    site: str


def run_subfolder(area: str, run: Run) -> str:
    """Return a run's path within `area`, relative to the log source's folder."""
    return (
        f"{escape_name(run.site)}/{area}/{run.run_date.isoformat().replace('-', '/')}"
    )


class TextZone:
    """A data lake zone, such as `rawdata` or `enriched`, spanning all sites of a log source."""

    def __init__(self, spark: SparkSession, path: str, area: str):
        prepare_session(spark)
        self.spark = spark
        self.folder = Folder(spark, path)
        self.area = area

    def subfolder(self, run: Run) -> str:
        """Return a run's path relative to the log source's folder."""
        return run_subfolder(self.area, run)

    def runs(self, candidates: Iterable[Run] | None = None) -> dict[Run, str]:
        """Map existing runs to their current paths, limited to `candidates` if given."""
        pending = get_pending_targets(self.folder, self._journal)
        if candidates is None:
            candidates = self._runs_at(
                [*self.folder.glob(f"[^_]*/{self.area}/[0-9]*/*/*"), *pending]
            )
        paths = {
            run: pending.get(self.subfolder(run), self.subfolder(run))
            for run in candidates
        }
        return {
            r: self.folder.path(p)
            for r, p in paths.items()
            if p and self.folder.exists(p)
        }

    def swap(self) -> FolderSwap:
        """Create a swap to replace or add folders in this zone."""
        return FolderSwap(self.folder, journal=self._journal)

    def finish_swap(self) -> None:
        """Complete an interrupted overwrite. Only the zone's writer may call this."""
        complete_pending_swap(self.folder, self._journal)

    def replace(
        self,
        lines: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        scope: Iterable[Run] = (),
    ) -> list[Run]:
        """Overwrite the runs present in `lines` and return them.

        `lines` must have `run_date`, `site`, the text as `value`, and the `partition_by` columns,
        which define subfolders within each run. The caller controls how rows are distributed
        across tasks. Runs in `scope` are cleared if they receive no lines.
        """
        swap = self.swap()
        partition_columns = (*Run._fields, *partition_by)
        lines = lines.withColumn("site", to_folder_name("site"))
        writer = lines.select(*partition_columns, "value").write.partitionBy(
            *partition_columns
        )
        writer.text(swap.staging.root, compression="none")

        staged = {}
        for path in swap.staging.glob("run_date=*/site=*"):
            date_str, site = (segment.split("=", 1)[1] for segment in path.split("/"))
            staged[Run(date.fromisoformat(date_str), unescape_name(site))] = path
        swap.publish(
            {self.subfolder(run): staged.get(run) for run in (*scope, *staged)}
        )
        return list(staged)

    def _runs_at(self, paths: Iterable[str]) -> Iterator[Run]:
        """Parse runs from folder paths, skipping paths with invalid dates."""
        for path in paths:
            site, _, date_str = path.partition(f"/{self.area}/")
            with suppress(ValueError):
                yield Run(
                    date.fromisoformat(date_str.replace("/", "-")), unescape_name(site)
                )

    @property
    def _journal(self) -> str:
        return f"_swaps/{self.area.replace('/', '-')}"
