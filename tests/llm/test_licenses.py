from pyspark.sql import functions as F

from gatelog.llm.license_templates import LicenseTemplate, standard_templates
from gatelog.llm.licenses import license_matches, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan

# Synthetic license text for the tests.
LICENSE_TEXT = generate_text("terms", 100)


def test_distinguishes_similar_templates_and_reports_exact_spans(spark):
    templates = standard_templates()
    prefix = "Préface 🙂 — "
    scanned_df = scan_licenses(
        create_documents_df(spark, [f"{prefix}{t.text} The end." for t in templates]),
        templates,
    )
    for doc_id, [match] in collect_by_doc_id(scanned_df, "matches").items():
        template = templates[doc_id]
        assert (match.license, match.kind, match.coverage) == (
            template.license,
            template.kind,
            1,
        )
        assert (match.start, match.end) == (
            len(prefix),
            len(prefix + template.text.rstrip("./")),
        )


def test_matches_full_license_text_without_separate_notice_match(spark):
    full_texts = {t.license: t.text for t in standard_templates() if t.kind == "text"}
    apache = full_texts["Apache-2.0"]
    mit = full_texts["MIT"]
    assert apache.endswith("END OF TERMS AND CONDITIONS")
    texts = [
        apache,
        mit,
        mit.partition("THE SOFTWARE IS")[0],
        apache.partition("8. Limitation")[0],
    ]
    matches = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, texts), standard_templates()),
        "matches",
    )
    assert {n: (m.license, m.kind, m.coverage == 1) for n, [m] in matches.items()} == {
        0: ("Apache-2.0", "text", True),
        1: ("MIT", "text", True),
        2: ("MIT", "notice", True),
        3: ("Apache-2.0", "text", False),
    }
    assert [matches[n][0].end for n in (0, 1)] == [len(apache), len(mit.rstrip("."))]


def test_coverage_is_fraction_of_template_words_matched(spark):
    words = LICENSE_TEXT.split()
    texts = [
        "\n * ".join(words).upper(),
        replace_words(LICENSE_TEXT, range(5, 95, 9)),
        " ".join([*words[:50], *generate_text("holder", 12).split(), *words[50:]]),
        " ".join(words[:70]),
        " ".join(words[:69]),
        f"{LICENSE_TEXT} {LICENSE_TEXT} {generate_text(0, 500)} {LICENSE_TEXT}",
        " ".join(reversed(words)),
    ]
    scanned_df = scan_licenses(
        create_documents_df(spark, texts),
        [LicenseTemplate("Own", "text", LICENSE_TEXT)],
    )
    expected = [[1], [0.9], [1], [0.7], [], [1, 1, 1], []]
    assert collect_by_doc_id(scanned_df, "matches.coverage") == dict(
        enumerate(expected)
    )


def test_scans_edge_case_rows_independently_without_shuffle(spark):
    notices = [
        {"doc_id": None, "text": f"{EDGE_CASE_TEXTS[-1]} {'All rights reserved. ' * 3}"}
    ] * 2
    scanned_df = scan_licenses(
        with_conflicting_columns(
            create_documents_df(spark, [*EDGE_CASE_TEXTS, *notices])
        ),
        standard_templates(),
    )
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert [len(row.matches) for row in scanned_df.collect()] == [0] * len(
        EDGE_CASE_TEXTS
    ) + [3, 3]


def test_returns_no_matches_without_documents_or_usable_templates(spark):
    assert (
        scan_licenses(create_documents_df(spark, []), standard_templates()).collect()
        == []
    )
    for templates in (
        [],
        [
            LicenseTemplate("Own", "text", None),
            LicenseTemplate("Own", "text", "two words"),
        ],
    ):
        assert collect_by_doc_id(
            scan_licenses(create_documents_df(spark, ["just two words"]), templates),
            "matches",
        ) == {0: []}


def test_detects_license_notices_in_sample_data(spark, sample_tables):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0",
        "rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    texts = collect_by_doc_id(
        spark.read.parquet(f"{sample_tables}/documents.parquet"), "text"
    )
    licenses_col = F.sort_array(F.collect_set("license")).alias("licenses")
    licenses_df = (
        license_matches(spark, sample_tables).groupBy("doc_id").agg(licenses_col)
    )
    assert collect_by_doc_id(licenses_df, "licenses") == {
        doc_id: [
            name
            for phrase, name in license_by_phrase.items()
            if phrase.lower() in text.lower()
        ]
        for doc_id, text in texts.items()
    }
