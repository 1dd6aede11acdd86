"""Convert between DataFrame rows and JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from gradehouse.functions.exact import percentage
from gradehouse.operators.exact_json import parse_json_entries
from gradehouse.operators.staging import stage

# Preserve null fields and microsecond timestamp precision when serializing.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_END_MARKER = "_end_of_text"
_CORRUPT_RECORD_COL = "_corrupt_text"

# Accept only standard JSON, of any length. Partially parsed records are reported as corrupt.
_PARSE_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

# Spark's parser reformats decimals, exponents and negative zero. It also rejects field names over
# 50,000 characters and nesting over 1,000 levels; neither can occur within these limits.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
_MAX_NATIVE_PARSE_BYTES = 50_000
_MAX_NATIVE_PARSE_BRACKETS = 500


def to_json_document(*columns: Column | str) -> Column:
    """Serialize the columns, in order, as a JSON object. Dates are formatted as yyyy-MM-dd."""
    return F.to_json(F.struct(*columns), WRITE_OPTIONS)


def parse_documents(
    df: DataFrame, json_col: str, fields: str | None = None
) -> DataFrame:
    """Replace ``json_col`` with a parsed ``document``, null unless it is exactly one JSON object.

    If ``fields`` (a DDL list of string or variant fields) is given, the document is a struct and
    duplicate keys resolve to the last value. Otherwise it is a map of all entries. Non-string
    values read as strings are returned as compact JSON with their original number formatting.

    Only the rare records that Spark's parser might alter or reject are decoded outside the JVM.
    """
    raw_json = F.col(json_col)
    needs_fallback = (
        (F.octet_length(raw_json) > _MAX_NATIVE_PARSE_BYTES)
        | raw_json.rlike(_LOSSY_NUMBER_PATTERN)
        | (F.regexp_count(raw_json, F.lit(r"[\[{]")) > _MAX_NATIVE_PARSE_BRACKETS)
    ).eqNullSafe(True)
    native_df = _parse_native(df.where(~needs_fallback), json_col, fields)
    return native_df.unionByName(
        _parse_lossless(df.where(needs_fallback), json_col, fields)
    )


def _parse_lossless(df: DataFrame, json_col: str, fields: str | None) -> DataFrame:
    entries = F.col("_entries")

    def extract(field: StructField) -> Column:
        entry = entries[field.name]
        if field.dataType != VariantType():
            return entry["text"].alias(field.name)
        as_string = F.when(entry["is_string"], entry["text"].cast("variant"))
        return as_string.otherwise(F.try_parse_json(entry["text"])).alias(field.name)

    if fields:
        document = F.when(
            entries.isNotNull(), F.struct(*map(extract, StructType.fromDDL(fields)))
        )
    else:
        document = F.transform_values(entries, lambda _, entry: entry["text"])
    other_cols = [name for name in df.columns if name != json_col]
    decoded_df = df.withColumn(
        "_entries", F.explode(F.array(parse_json_entries(F.col(json_col))))
    )
    return decoded_df.select(*other_cols, document.alias("document"))


def _parse_native(df: DataFrame, json_col: str, fields: str | None) -> DataFrame:
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the input
    # in an array whose next element must be an end marker derived from the input's hash.
    marker = F.xxhash64(json_col).cast("string")
    parts = (
        F.lit('{"items":['),
        F.col(json_col),
        F.lit(f',{{"{_END_MARKER}":"'),
        marker,
        F.lit('"}]}'),
    )
    element_type = (
        f"struct<{fields}, {_END_MARKER} string>" if fields else "map<string, string>"
    )
    schema = f"items array<{element_type}>, {_CORRUPT_RECORD_COL} string"
    parsed = F.from_json(F.concat(*parts), schema, _PARSE_OPTIONS)

    # Wrapping the parse in explode stops Spark from re-evaluating it for each filter and field.
    other_cols = [name for name in df.columns if name != json_col]
    df = df.withColumn("_parsed", F.explode(F.array(parsed)))
    items = F.col("_parsed.items")
    corrupt = F.col("_parsed")[_CORRUPT_RECORD_COL]
    is_valid = (
        corrupt.isNull()
        & (F.size(items) == 2)
        & (F.get(items, 1)[_END_MARKER] == marker)
    )
    document = F.get(items, 0).dropFields(_END_MARKER) if fields else F.get(items, 0)
    return df.select(*other_cols, F.when(is_valid, document).alias("document"))


def profile_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Count how often each top-level JSON field in ``json_col`` is present and how often null."""
    documents_df = parse_documents(df.select(json_col), json_col).where(
        F.col("document").isNotNull()
    )
    reversed_df = documents_df.select(
        F.reverse(F.map_keys("document")).alias("names"),
        F.reverse(F.map_values("document")).alias("values"),
    )

    def get_last_entry(name: Column) -> Column:
        value = F.element_at("values", F.array_position("names", name).cast("int"))
        return F.struct(name.alias("field"), value.isNull().alias("is_null"))

    # Append one null entry per document to get the document count in the same pass.
    entries = F.array_append(
        F.transform(F.array_distinct("names"), get_last_entry), F.lit(None)
    )
    counts_df = stage(
        reversed_df.select(F.inline(entries))
        .groupBy("field")
        .agg(F.count("*").alias("present"), F.count_if("is_null").alias("null_count"))
    )
    total_row = counts_df.where(F.col("field").isNull()).first()
    document_count = F.lit(total_row.present if total_row else 0).cast("long")
    return counts_df.where(F.col("field").isNotNull()).select(
        "field",
        document_count.alias("documents"),
        "present",
        "null_count",
        percentage(F.col("null_count"), document_count, places=1).alias("null_pct"),
    )
