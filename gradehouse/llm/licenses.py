"""License detection by normalised text digest, using only built-in Spark functions.

Text is normalised based on the SPDX matching guidelines, and its SHA-256 digest is joined against
the digests of known licences. Lookups run at document, paragraph and line level, since a licence is
often embedded in a longer text. There is no partial matching: adding or removing a single word
changes the digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradehouse.llm.columns import document_key, null_to_empty
from gradehouse.llm.corpus import join_document_results
from gradehouse.llm.license_texts import iter_license_texts
from gradehouse.operators.joins import lookup
from gradehouse.operators.staging import create_small_df, stage

SCOPES = ("document", "paragraph", "line")

# Maps spelling variants that are equivalent in a licence to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
}

_LINE_PREFIX = r"[^\p{L}\p{N}\n]*?"
# Require a symbol or year after "copyright": a wrapped line of licence text may also start with it.
_COPYRIGHT = r"(?:©|\(c\) *\d{4}|copyright\W{0,3}(?:©|\(c\)|\d{4}|year|yyyy))"
_COPYRIGHT_LINE = _COPYRIGHT + r"[^\n]*?(?=all rights reserved|\n|\z)"
_LIST_NUMBER = r"\d{1,2}[.)](?=[ \t]+\S)"
_IGNORED_PATTERN = rf"(?md)^{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"


def normalise_license_text(text: Column | str) -> Column:
    """Lowercase the text, standardise spellings and keep only letters, digits and newlines.

    Copyright notices and list item numbers are removed.
    """
    normalised = F.regexp_replace(F.lower(null_to_empty(text)), _IGNORED_PATTERN, "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalised = F.replace(normalised, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(normalised, r"[^\p{L}\p{N}\n]+", "")


def license_digests(texts: DataFrame) -> DataFrame:
    """Build a ``(digest, license)`` catalogue from non-null, non-blank ``(license, text)`` rows."""
    normalised = normalise_license_text("text")
    valid_df = texts.where(F.col("license").isNotNull() & normalised.rlike(r"[^\n]"))
    return stage(
        valid_df.select(_digest(normalised).alias("digest"), "license").distinct()
    )


def load_common_licenses(spark: SparkSession) -> DataFrame:
    """Build a catalogue from the licences and notices bundled in ``license_texts``."""
    return license_digests(
        create_small_df(spark, iter_license_texts(), "license string, text string")
    )


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Build a catalogue from a folder of files named ``<license>`` or ``<license>.txt``.

    The SPDX licence list uses this layout for its full texts. Use ``union`` to combine catalogues.
    """
    name = F.regexp_replace("_metadata.file_name", r"\.txt\z", "")
    # File names are percent-encoded. Escape "+" so that it is not decoded as a space.
    name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    files = spark.read.text(folder, wholetext=True)
    return license_digests(
        files.select(name.alias("license"), F.col("value").alias("text"))
    )


def find_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return ``(document, scope, license)`` for each text, paragraph or line in the catalogue."""
    if catalogue is None:
        catalogue = load_common_licenses(documents.sparkSession)
    normalised = F.col("canonical")
    parts = F.array(
        F.array(normalised), F.split(normalised, "\n\n"), F.split(normalised, "\n")
    )
    key = document_key().alias("document")
    digests = (
        documents.select(key, normalise_license_text("text").alias("canonical"))
        .select("document", F.posexplode(parts).alias("level", "parts"))
        .select(
            "document",
            F.lit(list(SCOPES))[F.col("level")].alias("scope"),
            F.explode("parts"),
        )
        .select("document", "scope", _digest(F.col("col")).alias("digest"))
    )
    return lookup(digests, catalogue, "digest", spread_by="document").drop("digest")


def license_report(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return ``(doc_id, license, scope, licenses)`` for every input row, including duplicates.

    ``licenses`` is a sorted, comma-separated list of all matches. ``license`` is the match with the
    widest ``scope``, with ties broken by name. All three are null if nothing matches, as with null
    or empty text. Text is never truncated, and rows with a null id are matched on their own text.
    Other columns are ignored, and empty input returns no rows.
    """
    scope_rank = F.array_position(F.lit(list(SCOPES)), F.col("scope"))
    matches = (
        find_licenses(documents, catalogue)
        .groupBy("document")
        .agg(
            F.min(F.struct(scope_rank, "license", "scope")).alias("widest"),
            F.array_join(F.sort_array(F.collect_set("license")), ",").alias("licenses"),
        )
        .select("document", "widest.license", "widest.scope", "licenses")
    )
    return join_document_results(documents, matches)


def _digest(normalised: Column) -> Column:
    return F.sha2(F.replace(normalised, F.lit("\n"), F.lit("")), 256)
