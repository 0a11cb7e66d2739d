"""Site settings: the layout of each site's files and the rules for detecting pending files."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.paths import PROCESSED_SUFFIX, file_name
from gatelog.sources.layouts import LAYOUTS, NEWEST_LAYOUT, PROXY_LAYOUTS, Layout
from gatelog.sources.tables import collect_settings, read_table

LOCAL = "local"

# Patterns for the full relative paths of pending files. Local sites match names at any depth that
# do not contain the processed suffix. Remote sites match the glob `*.*`, except names ending in it.
_PROCESSED_SUFFIX_PATTERN = PROCESSED_SUFFIX.replace(".", r"\.")
_LOCAL_PENDING_PATTERN = rf"(?s)\A(?!.*{_PROCESSED_SUFFIX_PATTERN}[^/]*+(?!.))"
_REMOTE_PENDING_PATTERN = rf"(?s)\A[^./]++\.[^/]*+(?<!{_PROCESSED_SUFFIX_PATTERN})(?!.)"


@dataclass(frozen=True)
class Site:
    """One site's settings.

    `new_schema` holds name substrings of devices that write the newest layout, and `magic_space`
    those of devices that write an extra field. None means that the setting is absent.
    """

    name: str
    base_layout: str | None = None
    new_schema: Sequence[str | None] | None = None
    magic_space: Sequence[str | None] | None = None
    location: str = LOCAL

    @property
    def layout(self) -> Layout | None:
        """The site-level layout, or None if the settings do not specify a known layout."""
        if self.new_schema is not None:
            return NEWEST_LAYOUT
        base = LAYOUTS.get(self.base_layout)
        return (
            base.with_extra_field() if base and self.magic_space is not None else base
        )

    @property
    def pending_pattern(self) -> str:
        """A regex, valid in Java and Python, matching the paths of files not yet loaded."""
        return (
            _LOCAL_PENDING_PATTERN
            if self.location == LOCAL
            else _REMOTE_PENDING_PATTERN
        )


def read_sites(spark: SparkSession, tables_dir: str) -> list[Site]:
    """Read the settings of all sites, sorted by name."""
    rows = collect_settings(read_table(spark, tables_dir, "proxy_sites"))
    return sorted((Site(*row) for row in rows), key=lambda site: site.name)


def lookup_by_site(values: dict[str, object], data_type: str) -> Column:
    """Look up each row's `site` in `values`, returning null for unmatched sites."""
    if not values:
        return F.lit(None).cast(data_type)
    lookup_map = F.create_map(
        *(F.lit(item) for pair in values.items() for item in pair)
    )
    return F.try_element_at(lookup_map, F.col("site")).cast(data_type)


def site_layout(sites: Sequence[Site]) -> Column:
    """Return the PROXY_LAYOUTS index for each row's site, or null for unknown sites."""
    return lookup_by_site(
        {s.name: PROXY_LAYOUTS.index(s.layout) for s in sites if s.layout}, "int"
    )


def device_layout(sites: Sequence[Site]) -> Column:
    """Like `site_layout`, but apply a setting only if the file name matches one of its devices."""
    index = site_layout(sites)
    for site in sites:
        if site.layout and (
            site.new_schema is not None or site.magic_space is not None
        ):
            index = F.when(
                F.col("site") == site.name, _layout_by_device(site)
            ).otherwise(index)
    return index


def is_pending(sites: Sequence[Site]) -> Column:
    """Return whether a row's `rel_path` is yet to be loaded; false for unconfigured sites."""
    conditions = [
        F.col("site").isin(
            [site.name for site in sites if site.pending_pattern == pattern]
        )
        & F.col("rel_path").rlike(pattern)
        for pattern in (_LOCAL_PENDING_PATTERN, _REMOTE_PENDING_PATTERN)
    ]
    return reduce(or_, conditions)


def _layout_by_device(site: Site) -> Column:
    index = F.when(_matches_device(site.new_schema), PROXY_LAYOUTS.index(NEWEST_LAYOUT))
    base = LAYOUTS.get(site.base_layout)
    if base is None:
        return index
    extended_index = PROXY_LAYOUTS.index(base.with_extra_field())
    index = index.when(_matches_device(site.magic_space), extended_index)
    return index.otherwise(PROXY_LAYOUTS.index(base))


def _matches_device(devices: Sequence[str | None] | None) -> Column:
    name = file_name("rel_path")
    matches = (name.contains(device) for device in devices or () if device is not None)
    return reduce(or_, matches, F.lit(False))
