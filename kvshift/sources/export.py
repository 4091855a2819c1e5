"""Scanning the export: one tagged item per line, with validity and latest-copy selection.

The export is a scan of a live table, so a retried task can write a file twice, sometimes with newer
versions of the same keys.  Every consumer therefore works on *valid* lines reduced to the latest
copy per key.  The scan parses each line once and reads five scalar members and a few shapes from it;
the wide item schema is applied only to the winning copy of each key, after
the shuffle, so the shuffle carries the raw line text rather than the wide nested struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvshift.sources.schema import ITEM_DDL

DIGITS = r"^[0-9]+\z"

# Quarantine reasons in the order they are tested; a line gets the first that applies.
REASONS = ["not_json", "no_key", "no_use_case", "no_version", "no_last_updated", "no_state"]

OPTIONAL_MEMBERS = {"index1": "s", "index2": "s", "index3": "s", "index4": "s", "updateMetadataApprovalMap": "m"}

HEADER_MEMBERS = {
    "TenantIdTransactionId": "s", "useCaseId": "s", "version": "n", "lastUpdatedDate": "n", "state": "s", "workflowId": "m",
} | OPTIONAL_MEMBERS
"""The attributes read for an item's header, with the tag that each should have."""

# Only the number of documents counts, so their contents are not copied out of the item.
HEADER_TYPE = "struct<" + ",".join(f"{name}:struct<{tag}:variant>" for name, tag in HEADER_MEMBERS.items()) + ",results:struct<l:array<boolean>>>"

HEADER_FIELDS = [
    "request_key", "use_case_id", "version_text", "last_updated_text", "state", "n_documents", "has_workflow", "n_optional",
]


def text_of(value: Column) -> Column:
    """The string that a parsed value is; null for any other."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def text_member(value: Column, path: str) -> Column:
    """The string at a path; null where it is absent or of another type."""
    return text_of(F.try_variant_get(value, path, "variant"))


def is_digits(text: Column) -> Column:
    return F.coalesce(text.rlike(DIGITS), F.lit(False))


def as_number(text: Column, dtype: str = "bigint") -> Column:
    """Digit text as a number; null when absent, not digits, or out of range."""
    return F.when(is_digits(text), text.try_cast(dtype))


def parse_marked(text: Column) -> Column:
    """The text's value, followed by the text's hash, as a variant list; null if it is no JSON.

    The parser stops at the end of the first value; with its own hash to follow, the text can have
    nothing after it (see :func:`is_object`).
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_object(marked: Column, text: Column) -> Column:
    """Whether the text is exactly one JSON object, given its :func:`parse_marked` value."""
    alone = (F.try_variant_get(marked, "$[1]", "bigint") == F.xxhash64(text)) & F.try_variant_get(marked, "$[2]", "variant").isNull()
    return F.coalesce(alone & F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def item_headers(text: Column) -> Column:
    """The header fields and quarantine reason of an item's text, as an array of one struct.

    To be exploded: unlike a projection, a generated row is never computed again by a filter on it, so
    each text is parsed once however many fields are read.
    """

    def fields(p: Column) -> Column:
        return F.struct(is_object(p, text).alias("is_object"), F.try_variant_get(p, "$[0]", HEADER_TYPE).alias("item"))

    def headers(h: Column) -> Column:
        held = {name: h["item"][name][tag] for name, tag in HEADER_MEMBERS.items()}
        present = {name: value.isNotNull() & ~F.is_variant_null(value) for name, value in held.items()}
        return F.struct(
            h["is_object"],
            text_of(held["TenantIdTransactionId"]).alias("request_key"),
            text_of(held["useCaseId"]).alias("use_case_id"),
            text_of(held["version"]).alias("version_text"),
            text_of(held["lastUpdatedDate"]).alias("last_updated_text"),
            text_of(held["state"]).alias("state"),
            F.size(h["item"]["results"]["l"]).alias("n_documents"),
            present["workflowId"].alias("has_workflow"),
            sum((present[name].cast("int") for name in OPTIONAL_MEMBERS), F.lit(0)).alias("n_optional"),
        )

    def classified(h: Column) -> Column:
        reason = (
            F.when(~h["is_object"], F.lit("not_json"))
            .when(h["request_key"].isNull(), F.lit("no_key"))
            .when(h["use_case_id"].isNull(), F.lit("no_use_case"))
            .when(~is_digits(h["version_text"]), F.lit("no_version"))
            .when(~is_digits(h["last_updated_text"]), F.lit("no_last_updated"))
            .when(h["state"].isNull(), F.lit("no_state"))
        )
        return F.struct(
            *(F.when(h["is_object"], h[name]).alias(name) for name in HEADER_FIELDS),
            reason.alias("reason"),
            as_number(h["version_text"]).alias("version"),
            as_number(h["last_updated_text"]).alias("last_updated"),
        )

    return F.transform(F.transform(F.transform(F.array(parse_marked(text)), fields), headers), classified)


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the header fields of each line and its quarantine reason (null when valid).

    A valid line is exactly one JSON object with a string key, use case and state and with a version and
    last update of digits; its other members are not checked.  A text that repeats a member name within one
    object is no JSON object here, as it leaves open which value counts.  Added columns: request_key,
    use_case_id, version_text, last_updated_text, state, n_documents, has_workflow, n_optional, reason,
    version, last_updated (numbers, null unless valid digits).
    """
    return lines.select("*", F.inline(item_headers(F.col(line_col))))


def valid_items(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid lines only, with their header fields."""
    return classify_lines(lines, line_col).filter(F.col("reason").isNull())


def latest_order() -> list[Column]:
    """Recency order of copies of one key: greater version, then last update, then line text."""
    return [
        F.col("version_text").try_cast("decimal(38,0)").desc_nulls_last(),
        F.col("last_updated_text").try_cast("decimal(38,0)").desc_nulls_last(),
        F.col("line").desc_nulls_last(),
    ]


def latest_per_key(valid: DataFrame, *key: str) -> DataFrame:
    """Keep one copy per key (``request_key`` unless given): the latest by :func:`latest_order`.

    One hash shuffle on the key; keys are near-unique, so no key group is large even when a tenant
    or use case is heavily skewed.
    """
    w = Window.partitionBy(*(key or ["request_key"])).orderBy(*latest_order())
    return valid.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def latest_items(lines: DataFrame) -> DataFrame:
    """Latest valid item per key, narrowed to what later stages need before the shuffle."""
    valid = valid_items(lines).select(
        "request_key", "use_case_id", "version_text", "last_updated_text", "state",
        "version", "last_updated", "n_documents", "line", "file_name", "line_no",
    )
    return latest_per_key(valid)


def parse_items(df: DataFrame, line_col: str = "line", ddl: str = ITEM_DDL, into: str = "item") -> DataFrame:
    """Parse the full tagged item of each line into a struct column."""
    return df.withColumn(into, F.from_json(F.col(line_col), ddl))
