from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from gatelog.functions import times
from gatelog.functions.paths import (
    escape_name,
    from_folder_name,
    to_folder_name,
    unescape_name,
)
from gatelog.functions.text import category_set, number
from gatelog.functions.urls import parse_url_components


def evaluate(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", function("text")).collect())


CASES = {
    number: {
        "7": 7,
        "-007": -7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "+7": None,
        "7\n": None,
    },
    category_set: {" News;news ;;Mail": ["news", "mail"], ";": [], None: None},
    times.bracketed_time: {
        "[05/Jan/2025:20:47:21 -0800]": datetime(2025, 1, 6, 4, 47, 21),
        "[05/Jan/2025:08:00:00 +0530]": datetime(2025, 1, 5, 2, 30),
        "[29/Feb/2025:08:00:00 +0000]": None,
        "[31/Dec/9999:23:59:59 -0800]": None,
        "05/Jan/2025:08:47:21 -0800": None,
    },
    times.epoch_time: {
        "0": datetime(1970, 1, 1),
        "1.000001": datetime(1970, 1, 1, 0, 0, 1, 1),
        "1.0000001": None,
        "-1": None,
        "1e3": None,
    },
    times.tsv_time: {
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2025-02-29T00:00:00Z": None,
        "2025-01-01T24:00:00Z": None,
        "2025-01-01T23:59:60Z": None,
        "0000-01-01T00:00:00Z": None,
        "2025-01-01 00:00:00Z": None,
    },
    times.folder_date: {
        "12-31-2024": date(2024, 12, 31),
        "31-12-2024": None,
        "1-1-2024": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parsers_accept_only_well_formed_input(spark, function):
    assert evaluate(spark, function, CASES[function]) == CASES[function]


def test_url_components_are_extracted_verbatim(spark):
    null_components = (None,) * 6
    expected = {
        "HTTP://u@x@A.test:80/a.b/%2.gz?q=?#f": (
            "HTTP",
            "A.test",
            "80",
            "/a.b/%2.gz",
            "q=?",
            "gz",
        ),
        "http://[::1]/a.b/c d?#f": ("http", "[::1]", None, "/a.b/c d", None, None),
        "http://u@:80/": null_components,
        "about:blank": null_components,
    }

    def parse_to_struct(url):
        return F.struct(*parse_url_components(url).values())

    assert evaluate(spark, parse_to_struct, expected) == expected


def test_folder_name_escaping_round_trips(spark):
    texts = ["", *map("".join, product("a._~%*+@=/ \né\U0001f600", repeat=2))]
    names = evaluate(spark, to_folder_name, texts)
    assert names == {text: escape_name(text) for text in texts}
    for name in names.values():
        assert name.isascii() and name[0] not in "._" and "/" not in name
    assert evaluate(spark, from_folder_name, names.values()) == {
        v: k for k, v in names.items()
    }
    assert [unescape_name(names[text]) for text in texts] == texts
