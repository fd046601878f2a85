"""Test that license matching ignores formatting but rejects modified terms."""

import hashlib
import textwrap
import time
from importlib.resources import files
from pathlib import Path

import pytest

from hazelake.llm.license_catalog import (
    LONG_LICENSE_DIGESTS,
    load_builtin_catalog,
    read_catalog,
)
from hazelake.llm.licenses import hash_catalog, scan_licenses
from hazelake.llm.queries import known_licenses
from tests.llm.corpora import make_corpus, generate_text, collect_sorted_rows

FOLDER = files("hazelake.llm") / "license_texts"
LICENSE_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text("utf-8") for file in FOLDER.iterdir()
}
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
}


def make_license_variants(text):
    """Yield equivalent variants of a license text. The copyright holders are fictitious."""
    title, _, body = text.partition("Copyright (c) <year> <holder>")
    yield text.upper().replace("\n", "\r\n")
    yield f"{title}Copyright 2001-2020 A. Person\n(c) 1999 B\n© C Ltd.\nAll rights reserved.{body}"
    yield textwrap.indent(
        body.replace("icense", "icence").replace(" and ", " & "), " * "
    )
    yield body.replace("1. ", "* ").replace("2. ", "(b) ").replace('"', "“")
    for width in (12, 45):
        paragraphs = body.replace("HOLDER", "OWNER").split("\n\n")
        yield "\n\n".join(
            textwrap.fill(p, width, break_long_words=False) for p in paragraphs
        )


def test_detects_all_license_variants(spark):
    cases = [
        (name, variant)
        for name, text in LICENSE_TEXTS.items()
        for variant in make_license_variants(text)
    ]
    docs = make_corpus(spark, enumerate(text for _, text in cases))
    result = scan_licenses(docs, load_builtin_catalog(spark))
    assert collect_sorted_rows(result, "doc_id", "license") == list(
        enumerate(name for name, _ in cases)
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_long_license_and_header_digests_match_system_licenses(spark):
    names = [
        name.removesuffix(".0") if "GPL" in name else name
        for name in LONG_LICENSE_DIGESTS
    ]
    texts = [(SYSTEM_LICENSE_DIR / name).read_text("utf-8") for name in names]
    texts[0] = texts[0].replace("[yyyy] [name of copyright owner]", "2020 A. Person")
    result = scan_licenses(
        make_corpus(spark, enumerate(texts)), load_builtin_catalog(spark)
    )
    assert collect_sorted_rows(result, "doc_id", "license") == list(
        enumerate(LONG_LICENSE_DIGESTS)
    )
    with_header = result.filter("array_contains(notices, license)")
    assert collect_sorted_rows(with_header, "license") == [
        ("Apache-2.0",),
        ("GPL-2.0",),
        ("GPL-3.0",),
    ]


def test_modified_license_text_does_not_match(spark):
    mit = LICENSE_TEXTS["MIT"]
    modified_texts = [
        mit + "Not for sale.",
        mit.replace("sell", "not sell"),
        mit[:-30],
        mit * 2,
    ]
    result = scan_licenses(
        make_corpus(spark, enumerate(modified_texts)), load_builtin_catalog(spark)
    )
    assert collect_sorted_rows(result, "license") == [(None,)] * 4


def test_notices_match_only_whole_lines_or_paragraphs(spark):
    texts = [
        f"# SPDX-License-Identifier: ISC\n{generate_text(0, 200_000)}\n{NOTICES['MIT']}",
        "code\n\n// Licensed under the Apache\n// Licence, version 2.0\n\ncode",
        f"It is not {NOTICES['MIT']}",
    ]
    result = scan_licenses(
        make_corpus(spark, enumerate(texts)), load_builtin_catalog(spark)
    )
    assert collect_sorted_rows(result, "doc_id", "license", "notices") == [
        (0, None, ["ISC", "MIT"]),
        (1, None, ["Apache-2.0"]),
        (2, None, []),
    ]


def test_repeated_line_terminators_do_not_cause_quadratic_scan(spark):
    texts = [
        terminator * 150_000 + LICENSE_TEXTS["MIT"]
        for terminator in "\r\x85\u2028\u2029"
    ]
    result = scan_licenses(
        make_corpus(spark, enumerate(texts)), load_builtin_catalog(spark)
    )
    start_time = time.monotonic()
    assert collect_sorted_rows(result, "license") == [("MIT",)] * len(texts)
    assert time.monotonic() - start_time < 30


def test_handles_edge_cases_with_custom_catalog(spark, tmp_path, as_on_a_cluster):
    custom_licenses = {
        "Own-2": "Do as\nyou like.",
        "Own-1": "DO AS YOU LIKE",
        "Blank": "-",
    }
    for name, text in custom_licenses.items():
        (tmp_path / f"{name}.txt").write_text(text)
    null_entries = spark.createDataFrame(
        [(None, "other"), ("None", None)], "license string, text string"
    )
    catalog = read_catalog(spark, str(tmp_path)).union(hash_catalog(null_entries))
    docs = make_corpus(
        spark, [(1, None), (2, ""), *[(3, "other")] * 2, (None, "Do, as you like")]
    )

    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    assert collect_sorted_rows(scan_licenses(docs, catalog)) == [
        (None, sha256_hex(b"do as you like"), "Own-1", ["Own-1"]),
        (1, sha256_hex(b""), None, []),
        (2, sha256_hex(b""), None, []),
        (3, sha256_hex(b"other"), None, []),
    ]
    assert scan_licenses(make_corpus(spark, []), catalog).count() == 0
    assert (
        collect_sorted_rows(scan_licenses(docs, catalog.limit(0)), "license")
        == [(None,)] * 4
    )


def test_finds_license_notices_in_dataset(spark, corpus_dir, texts):
    notices_by_doc = dict(
        collect_sorted_rows(known_licenses(spark, corpus_dir), "doc_id", "notices")
    )
    assert any(notices_by_doc.values())
    assert notices_by_doc == {
        doc_id: [
            name for name, line in NOTICES.items() if line in (text or "").split("\n")
        ]
        for doc_id, text in texts.items()
    }
