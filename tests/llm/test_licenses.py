import hashlib
import textwrap

from dustvane.llm import queries
from dustvane.llm.license_texts import ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from dustvane.llm.licenses import canonical_digest, known_licenses, scan_licenses
from tests.comparing import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    make_random_text,
)

LICENSE_COLUMNS = ["doc_id", "text_license", "licenses"]


def test_no_two_licenses_share_a_digest(spark):
    digests = known_licenses(spark).select(
        "license", canonical_digest("text").alias("digest")
    )
    assert digests.distinct().count() == digests.select("digest").distinct().count()


def test_digest_uses_canonicalized_text():
    # The copyright holder is fictional.
    text = "// Copyright (c) 2031 Jo\r\n 1. This Sub-Licence, v2.0,\n© Jo\nis FREE & “gratis”!"
    expected = hashlib.sha256(b"thissublicensev20isfreeandgratis").hexdigest()
    docs = documents([(1, text)])
    assert_rows(docs.select(canonical_digest("text")), [(expected,)])
    assert_rows(scan_licenses(docs).select("digest"), [(expected,)])


def test_licenses_match_after_reformatting_but_not_rewording():
    texts, expected = [], []
    for name, text in LICENSE_TEXTS.items():
        for width in (23, 41, 72):
            wrapped = textwrap.fill(
                text, width, initial_indent=" * ", subsequent_indent=" * "
            )
            reformatted = (
                wrapped.replace("icense", "icence")
                .replace("http:", "https:")
                .swapcase()
            )
            # The copyright holder is fictional.
            texts.append(f"/* Copyright © 1999-2031 Example Ltd.\n{reformatted}\n */")
            expected.append((len(expected), name, [name]))
        texts.append(text.replace(" the ", " no ", 1).replace(" for ", " but ", 1))
        expected.append((len(expected), None, []))
    assert_rows(
        scan_licenses(documents(make_document_rows(texts))).select(*LICENSE_COLUMNS),
        expected,
    )


def test_notices_match_only_whole_lines_or_paragraphs():
    texts = [
        f"{make_random_text(1, 30)}\nRELEASED UNDER THE MIT LICENCE\n{make_random_text(2, 30)}\nAll rights reserved.",
        f"{make_random_text(3, 30)}\n\n{LICENSE_TEXTS['MPL-2.0']}\n\n# SPDX-License-Identifier: CC-BY-4.0",
        "This was never released under the MIT License.",
    ]
    expected = [
        (0, None, [ALL_RIGHTS_RESERVED, "MIT"]),
        (1, None, ["CC-BY-4.0", "MPL-2.0"]),
        (2, None, []),
    ]
    assert_rows(
        scan_licenses(documents(make_document_rows(texts))).select(*LICENSE_COLUMNS),
        expected,
    )


def test_custom_catalog_with_edge_case_rows(spark, as_if_large):
    entries = [
        ("own", make_random_text(1008, 120).title()),
        ("blank", "---"),
        ("missing", None),
    ]
    catalog_df = spark.createDataFrame(entries, "license string, text string")
    scanned_df = scan_licenses(
        corpus.with_conflicting_columns(documents(EDGE_CASE_ROWS)), catalog_df
    )
    unlicensed_rows = [
        (doc_id, None, [])
        for doc_id, text, _ in EDGE_CASE_ROWS
        if text != make_random_text(1008, 120)
    ]
    assert_rows(
        scanned_df.select(*LICENSE_COLUMNS), [(1008, "own", ["own"]), *unlicensed_rows]
    )
    assert scan_licenses(documents([])).isEmpty()


def test_detects_license_notices_in_sample_data(spark, medium_tables):
    notices = {
        "MIT": "Released under the MIT License.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    }
    texts = corpus.read_texts(medium_tables)
    rows = queries.license_scan(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for name, notice in notices.items():
        expected_ids = {
            doc_id for doc_id, text in texts.items() if notice in text.split("\n")
        }
        assert expected_ids and expected_ids <= {
            row.doc_id for row in rows if name in row.licenses
        }
    licensed_texts = [texts[row.doc_id].lower() for row in rows if row.licenses]
    assert all("license" in text or "reserved" in text for text in licensed_texts)
