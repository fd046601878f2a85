"""Catalogs of known licences. Each row pairs a `license` identifier with a text `digest`."""

from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from hazelake.llm.licenses import hash_catalog

# SPDX identifiers mapped to the names used in licence notices.
LICENSE_NAMES = {
    "0BSD": "the BSD Zero Clause License",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "BSL-1.0": "the Boost Software License, Version 1.0",
    "CC-BY-4.0": "a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "a Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-ND-4.0": "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-SA-4.0": "a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC0-1.0": "CC0 1.0 Universal",
    "EPL-2.0": "the Eclipse Public License, version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "Unlicense": "the Unlicense",
    "Zlib": "the zlib License",
}

# Common prefixes of single-sentence licence notices.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "License:",
)

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)

# The first paragraph of each licence's recommended source file header.
HEADERS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General", 3),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "GPL-2.0": _GNU_HEADER.format("General", 2),
    "GPL-3.0": _GNU_HEADER.format("General", 3),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", 3),
}

# Precomputed `hash_catalog` digests of full licence texts that are too long to bundle.
LONG_LICENSE_DIGESTS = {
    "Apache-2.0": "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2",
    "CC0-1.0": "39d45f9c62b038145006a228a201a41f601ba17dc8b3133443fa291466ba1913",
    "GFDL-1.3": "cc84a6c6a2b84e8cde0619ed37d987e1a9b39e53ddcaf34f4735e2138dfe6e4a",
    "GPL-2.0": "900758e41e829e2d70e5d6efd9883ea34bd2f990abef5f05b12ece4bafa17d2b",
    "GPL-3.0": "819b06c3996f37850917e7a4bd9811c4ff2e4e1b9fa0722a8cfb495eab6588cf",
    "LGPL-2.1": "b62d04c0ab535d82cb96aefa3f4237155d798a1f839aca5ae98ba49f03f3bc7b",
    "LGPL-3.0": "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    "MPL-2.0": "2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b",
}


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Load the catalog of common full licence texts and standard notices for `LICENSE_NAMES`."""
    identifiers, texts = zip(
        *_read_license_texts(), *_generate_notices(), *HEADERS.items()
    )
    texts_df = spark.createDataFrame(pa.table({"license": identifiers, "text": texts}))
    precomputed = pa.table(
        {
            "license": list(LONG_LICENSE_DIGESTS),
            "digest": list(LONG_LICENSE_DIGESTS.values()),
        }
    )
    return hash_catalog(texts_df).unionByName(spark.createDataFrame(precomputed))


def read_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Read a catalog from a directory with one `<identifier>.txt` per licence, as SPDX provides."""
    texts = spark.read.text(catalog_dir, wholetext=True, pathGlobFilter="*.txt")
    identifier = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return hash_catalog(
        texts.select(identifier.alias("license"), col("value").alias("text"))
    )


def _read_license_texts() -> Iterator[tuple[str, str]]:
    """Yield bundled licences with variants of the title line, which many copies omit or change."""
    for file in (files(__package__) / "license_texts").iterdir():
        identifier = file.name.removesuffix(".txt")
        title, _, body = file.read_text("utf-8").partition("\n")
        for heading in ("", title, f"The {title}", f"The {title} ({identifier})"):
            yield identifier, f"{heading}\n{body}"


def _generate_notices() -> Iterator[tuple[str, str]]:
    for identifier, name in LICENSE_NAMES.items():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for prefix in NOTICE_PREFIXES:
            yield identifier, f"{prefix} {name}."
            yield identifier, f"{prefix} {identifier}."
