"""Licence detection by hashing normalised text.

Copies of a licence differ in ways that do not change its terms. Following the SPDX matching
guidelines, normalisation ignores case, punctuation, layout, list numbering and copyright lines,
and maps spelling variants to a canonical form. Any other change produces a different digest, so a
licence with an added or modified clause never matches the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from hazelake.llm.documents import document_key, text_or_empty
from hazelake.sources.scratch import materialize

# Maps each spelling variant to its canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Stop at every kind of line terminator, or consecutive ones would be rescanned from each line.
_LINE_START = r"(?m)^[^\p{L}\p{N}\n\r\x85\p{Zl}\p{Zp}(©]*+"
# Require a symbol or year, since a wrapped clause can also begin with "copyright" or "(c)".
_COPYRIGHT_LINE = r"(?:copyright:?\h*+(?:\(c\)|[©<\[{\d])|\(c\)\h*+\d{4}|©).*"
_RIGHTS_RESERVED = r"all rights reserved\b"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\s)"
_IGNORED = f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_RIGHTS_RESERVED}|{_LIST_NUMBER})"
# Matches any run of separators except a single space, which is already normalised.
_SEPARATORS = r"[^\p{L}\p{N}\n](?:[^\p{L}\p{N}\n]++|(?<! ))"


def hash_catalog(license_texts: DataFrame) -> DataFrame:
    """Return the `license` and `digest` of each catalog `text`, skipping texts with no words."""
    normalised = license_texts.select(
        "license", _normalise_lines(text_or_empty()).alias("lines")
    )
    non_blank = normalised.filter(col("lines").rlike(r"\S"))
    return non_blank.select("license", _compute_digest(col("lines")).alias("digest"))


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the `doc_id`, full-text `digest`, `license` and `notices` of each document.

    `license` is the catalog identifier that matches the full text, if any. `notices` is the sorted
    list of identifiers that match a whole line or paragraph. If catalog entries share a digest,
    the first identifier in sort order is used; entries containing a null are ignored.

    Null or empty text gets the empty-string digest and no licence; long text is hashed in full.
    Ids may be null, and rows with the same id and text are deduplicated. Empty input returns no
    rows, and an empty catalog matches no licences. Only digests are shuffled.
    """
    # Materialize the catalog so Spark knows its size and broadcasts it only if it is small enough.
    lookup = materialize(
        catalog.groupBy("digest").agg(F.min("license").alias("license"))
    )
    joined = _compute_document_digests(docs).join(lookup, "digest", "left")
    is_full_text = col("place") == 0
    return (
        joined.filter(is_full_text | col("license").isNotNull())
        .groupBy("identity")
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("digest"),
            F.max(when(is_full_text, col("license"))).alias("license"),
            sort_array(collect_set(when(~is_full_text, col("license")))).alias(
                "notices"
            ),
        )
        .select("identity.doc_id", "digest", "license", "notices")
    )


def _compute_document_digests(docs: DataFrame) -> DataFrame:
    """Hash each document's full text (at `place` 0), followed by its paragraphs and lines."""
    normalised = docs.select(
        document_key(), _normalise_lines(text_or_empty()).alias("lines")
    )
    segments = concat(array("lines"), split("lines", "\n ?\n"), split("lines", "\n"))
    exploded = normalised.select(
        "identity", posexplode_outer(segments).alias("place", "unit")
    )
    return exploded.select(
        "identity", "place", _compute_digest(col("unit")).alias("digest")
    )


def _normalise_lines(text: Column) -> Column:
    """Normalise the words of a text, preserving line breaks."""
    stripped = regexp_replace(lower(text), _IGNORED, "")
    words = regexp_replace(replace(stripped, lit("&"), lit(" and ")), _SEPARATORS, " ")
    return _normalise_spelling(words, phrases=False)


def _compute_digest(lines: Column) -> Column:
    """Join and hash the lines. Phrases can span lines, so they are normalised after joining."""
    trimmed = array_remove(transform(split(lines, "\n"), lambda line: trim(line)), "")
    return sha2(_normalise_spelling(array_join(trimmed, " "), phrases=True), 256)


def _normalise_spelling(text: Column, phrases: bool) -> Column:
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        if (" " in variant) == phrases:
            text = replace(text, lit(variant), lit(canonical))
    return text
