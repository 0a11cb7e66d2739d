"""Lenient URL parsing that preserves the text as logged.

Logged URLs contain spaces, unescaped percent signs and non-ASCII hosts, which Spark's `parse_url`
rejects. Components are not decoded or case-normalized, and missing or empty components are null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatelog.functions.text import extract_or_null

_URL = (
    r"\A([A-Za-z]+)://"
    r"(?:[^/?#]*@)?+"  # userinfo
    r"(?!:[0-9]+(?:[/?#]|\z))"  # reject a port without a host
    r"([^/?#]+?)(?::([0-9]+))?(?=[/?#]|\z)"
    r"([^?#]*)(?:\?([^#]*))?"
)
_URL_COMPONENTS = ("url_scheme", "url_host", "url_port", "url_path", "url_query")


def url_host(url: Column | str) -> Column:
    """Extract the host, returning null if the text is not a URL."""
    return extract_or_null(url, _URL, _URL_COMPONENTS.index("url_host") + 1)


def parse_url_components(url: Column | str) -> dict[str, Column]:
    """Return scheme, host, port, path, query and extension by column name; null for non-URLs."""
    components = {
        name: extract_or_null(url, _URL, group)
        for group, name in enumerate(_URL_COMPONENTS, start=1)
    }
    last_segment = F.substring_index(components["url_path"], "/", -1)
    return {
        **components,
        "url_extension": extract_or_null(last_segment, r"\.([^.]*+)\z"),
    }
