"""Licence detection by canonical digest: normalise a text, hash it and look up the hash.

The canonical form is modelled on the SPDX matching guidelines. It ignores case, whitespace,
punctuation, comment markers, list numbers, copyright lines and equivalent spelling variants.
Any other change produces a different digest, so a modified licence never matches the original.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dustvane.llm.frames import document_key, salted_join, checkpoint_step
from dustvane.llm.license_texts import iter_license_variants

# Spelling variants mapped to their standard form, applied after removing spaces and hyphens.
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Require a copyright sign or year so that a sentence wrapped before "copyright notice" is kept.
_SIGN_OR_YEAR = r"(?:\(c\)|©|[\[<]?(?:\d{4}|year|yyyy))"
_COPYRIGHT = rf"(?:copyright[ \t:]*+{_SIGN_OR_YEAR}|\(c\)[ \t]*+\d{{4}}|©)"
_COPYRIGHT_LINE = rf"\n[^\p{{L}}\p{{N}}\n©(]*+{_COPYRIGHT}[^\n]*+"
# Match list numbers after the end of a sentence, regardless of line wrapping.
_LIST_NUMBER = r"((?:[.:;]\s|\A)[^\p{L}\p{N}]{0,40}+)\d{1,2}[.)](?=\s)"
_PUNCTUATION = r"[^a-z\p{L}\p{N}\n]++"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with one ``license`` and ``text`` row per licence variant."""
    licenses, texts = zip(*iter_license_variants())
    return spark.createDataFrame(pa.table({"license": licenses, "text": texts}))


def canonical_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the full text's canonical form."""
    return F.sha2(_normalize_spelling(_remove_newlines(_normalize_lines(text))), 256)


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return one row per document with its ``digest`` and the licences it matches or contains.

    ``text_license`` is the licence that matches the full text. ``licenses`` is a sorted list of
    that licence and any that match a whole paragraph or line, which is how notices appear in
    longer documents. ``catalogue`` has ``license`` and ``text`` columns and may be of any size:
    its digests are broadcast only if there are few of them.

    Null text gets the digest of the empty string and no licence. Rows with the same id and text
    are treated as one document.
    """
    catalogue = known_licenses(docs.sparkSession) if catalogue is None else catalogue
    digests = catalogue.select(
        "license", canonical_digest("text").alias("digest")
    ).distinct()
    digests = checkpoint_step(digests.where(F.col("digest") != F.sha2(F.lit(""), 256)))

    lines = F.col("lines")
    paragraphs = F.transform(
        F.split(lines, "\n\n"), lambda part: _normalize_spelling(_remove_newlines(part))
    )
    paragraph_forms = F.when(lines.contains("\n\n"), paragraphs).otherwise(F.array())
    canonical_forms = F.concat(
        F.array(_normalize_spelling(_remove_newlines(lines))),
        paragraph_forms,
        F.split(_normalize_spelling(lines), "\n"),
    )
    normalized = docs.select(document_key(), _normalize_lines("text").alias("lines"))
    units = normalized.select(
        "doc", F.posexplode_outer(canonical_forms).alias("unit", "form")
    )

    is_full_text = F.col("unit") == 0
    hashed = units.select("doc", "unit", F.sha2("form", 256).alias("digest"))
    joined = salted_join(hashed, digests, ["digest"], "left")
    matches = joined.where(is_full_text | F.isnotnull("license"))
    scanned = matches.groupBy("doc").agg(
        F.min(F.when(is_full_text, F.col("digest"))).alias("digest"),
        F.min(F.when(is_full_text, F.col("license"))).alias("text_license"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
    )
    return scanned.select("doc.doc_id", "digest", "text_license", "licenses")


def _normalize_lines(text: Column | str) -> Column:
    """Lowercase, drop copyright lines and list numbers, and keep letters, digits and line feeds."""
    lowered = F.concat(F.lit("\n"), F.lower(F.coalesce(text, F.lit(""))))
    cleaned = F.regexp_replace(
        F.regexp_replace(lowered, _COPYRIGHT_LINE, "\n"), _LIST_NUMBER, "$1"
    )
    return F.regexp_replace(
        F.replace(cleaned, F.lit("&"), F.lit("and")), _PUNCTUATION, ""
    )


def _remove_newlines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def _normalize_spelling(text: Column) -> Column:
    for variant, standard in _SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(standard))
    return text
