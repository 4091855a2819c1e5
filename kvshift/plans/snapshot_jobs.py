"""Jobs over the export snapshot: parsing, quarantine, de-duplication and per-item reshaping.

Every job takes the folder holding the source tables and returns a DataFrame; jobs that must leave
files behind write them under the session's shared folder first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from kvshift.functions.json_trees import decode_item, encode_item
from kvshift.functions.tagged import null_pattern_id
from kvshift.operators.json_nodes import found_tags, infer_union_schema, line_leaves, tag_conflict_paths, text_function
from kvshift.operators.nested import widen_void_types
from kvshift.operators.selection import drop_rows_by_state
from kvshift.plans import snapshot as snap
from kvshift.plans.migrate import contract_items
from kvshift.plans.profiles import RESULTS_COLUMN
from kvshift.plans.raw_items import (
    edit_documents, member, members, open_columns, parsed, profile_members, rename_members, wrap_workflow,
)
from kvshift.session import cut_lineage, new_run_dir
from kvshift.sinks.flags import flag_run
from kvshift.sources.catalog import read_catalog_table, register_table
from kvshift.sources.schema import ITEM_DDL

# Reference SQL (DuckDB) of the jobs below, each appended to snap.LATEST_ITEMS_SQL.
PARSE_EXPORT_ITEMS_SQL = """
SELECT file_name, line_no, request_key AS item_key, use_case_id, version_text AS version,
       last_updated_text AS last_updated, state,
       CASE WHEN json_type(line, '$.results.l') = 'ARRAY'
            THEN CAST(json_array_length(line, '$.results.l') AS INTEGER) END AS n_documents,
       coalesce(json_type(line, '$.workflowId.m') = 'OBJECT', false) AS has_workflow,
       CAST((json_type(line, '$.index1.s') IS NOT NULL)::INT + (json_type(line, '$.index2.s') IS NOT NULL)::INT
          + (json_type(line, '$.index3.s') IS NOT NULL)::INT + (json_type(line, '$.index4.s') IS NOT NULL)::INT
          + (json_type(line, '$.updateMetadataApprovalMap.m') IS NOT NULL)::INT AS INTEGER) AS n_optional
FROM classified WHERE is_object
"""

QUARANTINE_BAD_EXPORT_LINES_SQL = """
SELECT file_name, line_no, reason FROM classified WHERE reason IS NOT NULL
"""

DEDUPE_SNAPSHOT_ITEMS_SQL = """
, counts AS (
  SELECT request_key, count(*) AS n_lines, count(DISTINCT line) AS n_distinct FROM valid GROUP BY request_key
)
SELECT l.request_key, c.n_lines, c.n_distinct, l.version, l.last_updated, l.state
FROM latest l JOIN counts c USING (request_key)
"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT request_key, count(*) AS n_lines, count(DISTINCT line) AS n_distinct_lines,
       count(DISTINCT version_dec) AS n_versions, list_sort(list(DISTINCT file_name)) AS files
FROM valid GROUP BY request_key HAVING count(*) >= 2
"""

READ_CATALOG_TABLE_SQL = """
SELECT request_key, version, state FROM valid
"""

CONCAT_USECASE_VERSION_SQL = """
SELECT request_key, use_case_id || ':' || version_text AS usecase_and_version FROM latest
"""

NULL_PATTERN_ID_SQL = """
SELECT request_key, CAST(
    (coalesce(json_type(line, '$.index1'), 'NULL') = 'NULL')::INT
  + 2 * (coalesce(json_type(line, '$.index2'), 'NULL') = 'NULL')::INT
  + 4 * (coalesce(json_type(line, '$.index3'), 'NULL') = 'NULL')::INT
  + 8 * (coalesce(json_type(line, '$.index4'), 'NULL') = 'NULL')::INT
  + 16 * (coalesce(json_type(line, '$.updateMetadataApprovalMap'), 'NULL') = 'NULL')::INT AS INTEGER) AS null_pattern
FROM latest
"""

DROP_COMPLETE_ROWS_SQL = """
SELECT file_name, line_no, state FROM classified
WHERE is_object AND request_key IS NOT NULL AND state IS DISTINCT FROM 'COMPLETE'
"""

EXPLODE_DOCUMENT_METADATA_SQL = """
, docs AS (
  SELECT request_key, line, unnest(range(CAST(json_array_length(line, '$.results.l') AS BIGINT))) AS i
  FROM latest WHERE json_type(line, '$.results.l') = 'ARRAY'
)
SELECT request_key, CAST(i AS INTEGER) AS doc_index,
  json_extract_string(line, '$.results.l[' || i || '].m.otherAttributes.m.invoiceNumber.s') AS invoice_number,
  json_extract_string(line, '$.results.l[' || i || '].m.otherAttributes.m.invoiceType.s') AS invoice_type,
  json_extract_string(line, '$.results.l[' || i || '].m.otherAttributes.m.Flavor.s') AS flavor,
  json_extract_string(line, '$.results.l[' || i || '].m.otherAttributes.m.orderId.s') AS order_id,
  json_extract_string(line, '$.results.l[' || i || '].m.otherAttributes.m.marketplaceId.s') AS marketplace_id,
  json_extract_string(line, '$.results.l[' || i || '].m.storageAttributes.m.storageType.s') AS storage_type,
  CAST(json_extract_string(line, '$.results.l[' || i || '].m.storageAttributes.m.storageDate.n') AS BIGINT) AS storage_date,
  json_extract_string(line, '$.results.l[' || i || '].m.storageAttributes.m.storageTypeSpecificAttributes.m.DOCUMENT_ID.s') AS document_id
FROM docs
"""

PARSED_COLUMNS = [
    "file_name", "line_no", "request_key", "use_case_id", "version_text", "last_updated_text",
    "state", "n_documents", "has_workflow", "n_optional",
]


def parse_export_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header fields of every line that is one JSON object; other lines go to a quarantine folder."""
    classified = snap.classified_lines(spark, data_dir)
    out = new_run_dir(spark, "parse-quarantine")
    (
        classified.filter(F.col("reason") == "not_json")
        .select("file_name", "line_no", "reason", "line")
        .write.mode("errorifexists").json(out)
    )
    return (
        classified.filter(F.col("reason").isNull() | (F.col("reason") != "not_json"))
        .select(*PARSED_COLUMNS)
        .withColumnsRenamed({"request_key": "item_key", "version_text": "version", "last_updated_text": "last_updated"})
    )


def quarantine_bad_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every invalid line with its first reason to a folder, and return what was written."""
    out = new_run_dir(spark, "quarantine")
    (
        snap.classified_lines(spark, data_dir)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "reason", "line")
        .write.mode("errorifexists").json(out)
    )
    return spark.read.schema("file_name string, line_no bigint, reason string, line string").json(out).select(
        "file_name", "line_no", "reason"
    )


def dedupe_snapshot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One latest item per key with the number of its copies and of their distinct texts.

    Hash aggregations only: the latest copy is the maximum of (version, last update, line text) and
    is combined map-side, and distinct texts are counted by Spark's two-step distinct aggregation,
    keyed first by (key, text).  No key's copies are sorted together in one task.
    """
    valid = snap.classified_lines(spark, data_dir).filter(F.col("reason").isNull())
    latest = F.max(
        F.struct(
            F.col("version_text").try_cast("decimal(38,0)").alias("v"),
            F.col("last_updated_text").try_cast("decimal(38,0)").alias("u"),
            F.col("line").alias("line"),
            "version",
            "last_updated",
            "state",
        )
    )
    return valid.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("line").alias("n_distinct"),
        latest.alias("_latest"),
    ).select(
        "request_key",
        "n_lines",
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        F.col("_latest.version").alias("version"),
        F.col("_latest.last_updated").alias("last_updated"),
        F.col("_latest.state").alias("state"),
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on two or more valid lines: how many copies, how they differ and which files hold them.

    One aggregation per key over (count, distinct texts, distinct versions, file set); the file set
    is bounded by the number of export files, whatever the key's number of copies.
    """
    valid = snap.classified_lines(spark, data_dir).filter(F.col("reason").isNull())
    per_key = valid.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("line").cast("bigint").alias("n_distinct_lines"),
        F.count_distinct(F.col("version_text").try_cast("decimal(38,0)")).cast("bigint").alias("n_versions"),
        F.array_sort(F.collect_set("file_name")).alias("files"),
    )
    return per_key.filter(F.col("n_lines") >= 2)


def read_catalog_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the valid export items as a catalog table, then load it whole by name."""
    valid = snap.classified_lines(spark, data_dir).filter(F.col("reason").isNull())
    database, table = register_table(
        spark,
        valid.select("file_name", "line_no", "request_key", "version", "state", "line"),
        database="kvshift_exports",
        table="snapshot_" + new_run_dir(spark, "t").rsplit("-", 1)[-1],
    )
    return read_catalog_table(spark, database, table).select("request_key", "version", "state")


def _results_json(spark: SparkSession, data_dir: str, profile_name: str) -> DataFrame:
    """The results of each latest item after a profile's document rules; null where an item has none."""
    profile = snap.profile(spark, data_dir, profile_name)
    edited = lambda item: edit_documents(member(item, RESULTS_COLUMN), lambda found: profile_members(found, profile))
    return snap.latest(spark, data_dir).select("request_key", F.to_json(parsed(F.col("line"), edited)).alias("results_json"))


def rename_top_level_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level member names of each latest item after the script profile's top-level renames."""
    renames = snap.profile(spark, data_dir, "script").top_renames
    names = lambda item: F.map_keys(rename_members(F.map_filter(members(item), lambda k, v: ~F.is_variant_null(v)), renames))
    return snap.latest(spark, data_dir).select("request_key", F.array_sort(parsed(F.col("line"), names)).alias("top_members"))


def rename_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results list of each latest item with document members renamed by the script profile."""
    return _results_json(spark, data_dir, "script")


def widen_void_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's raw-details list, its void element type widened to string."""
    items = widen_void_types(snap.latest_item_columns(spark, data_dir), RESULTS_COLUMN)
    docs = items.select("request_key", F.posexplode(f"{RESULTS_COLUMN}.l").alias("doc_index", "doc"))
    return docs.filter(F.col("doc.m.rawDataStorageDetailsList").isNotNull()).select(
        "request_key",
        F.col("doc_index").cast("int").alias("doc_index"),
        F.col("doc.m.rawDataStorageDetailsList.l").alias("raw_details"),
    )


def wrap_workflow_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each latest item's workflow nested under generateInvoiceGraph; absent stays absent."""
    wrapped = parsed(F.col("line"), lambda item: wrap_workflow(member(item, "workflowId")))
    return snap.latest(spark, data_dir).select("request_key", F.to_json(wrapped).alias("workflow_json"))


def drop_nested_storage_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results list of each latest item without the final profile's drop list."""
    drops = replace(snap.profile(spark, data_dir, "final"), document_renames={})
    edited = lambda item: edit_documents(member(item, RESULTS_COLUMN), lambda found: profile_members(found, drops))
    return snap.latest(spark, data_dir).select("request_key", F.to_json(parsed(F.col("line"), edited)).alias("results_json"))


def keep_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results list of each latest item with only the keep list's document members."""
    return _results_json(spark, data_dir, "final_keep")


def concat_usecase_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use case and version of each latest item joined by a colon."""
    return snap.latest(spark, data_dir).select(
        "request_key", F.concat("use_case_id", F.lit(":"), "version_text").alias("usecase_and_version")
    )


def decode_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each latest item with its type tags stripped, as JSON."""
    decoded = text_function(decode_item)(F.col("line"))
    return snap.latest(spark, data_dir).select("request_key", decoded.alias("decoded_json"))


def encode_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded items tagged again: the inverse of decoding."""
    encoded = text_function(encode_item)(F.col("decoded_json"))
    return decode_attributes_job(spark, data_dir).select("request_key", encoded.alias("item_json"))


def null_pattern_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bit mask of the optional target columns each latest item lacks."""
    optional = list(snap.contract(spark, data_dir).optional)
    items = open_columns(snap.latest(spark, data_dir).select("request_key", "line"), [c for c, _ in optional])
    return items.select("request_key", null_pattern_id(optional).alias("null_pattern"))


def select_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which target columns each migrated item has, in contract order, and how many others it had."""
    con = snap.contract(spark, data_dir)
    latest = snap.latest(spark, data_dir).select("request_key", "line")
    items = contract_items(latest, snap.profile(spark, data_dir, "script"), con)
    present = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in con.columns]))
    return items.select(
        F.col("row.request_key").alias("request_id"),
        present.alias("present_columns"),
        (F.size(F.json_object_keys("row.line")) - F.size(present)).cast("int").alias("n_unlisted"),
    )


def drop_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines with a key, leaving out those whose state is exactly COMPLETE."""
    classified = snap.classified_lines(spark, data_dir)
    keyed = classified.filter((F.col("reason").isNull() | (F.col("reason") != "not_json")) & F.col("request_key").isNotNull())
    return drop_rows_by_state(keyed, "state", ["COMPLETE"]).select("file_name", "line_no", "state")


def flatten_leaves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per leaf of each latest item, with its full path and list positions."""
    return line_leaves(snap.latest(spark, data_dir), "line", "request_key")


def explode_document_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per document with its main invoice and storage fields."""
    items = snap.latest_item_columns(spark, data_dir)
    docs = items.select("request_key", F.posexplode(f"{RESULTS_COLUMN}.l").alias("doc_index", "doc"))
    tags = F.col("doc.m.otherAttributes.m")
    storage = F.col("doc.m.storageAttributes.m")
    return docs.select(
        "request_key",
        F.col("doc_index").cast("int").alias("doc_index"),
        tags["invoiceNumber"]["s"].alias("invoice_number"),
        tags["invoiceType"]["s"].alias("invoice_type"),
        tags["Flavor"]["s"].alias("flavor"),
        tags["orderId"]["s"].alias("order_id"),
        tags["marketplaceId"]["s"].alias("marketplace_id"),
        storage["storageType"]["s"].alias("storage_type"),
        F.when(storage["storageDate"]["n"].rlike("^[0-9]+$"), storage["storageDate"]["n"].try_cast("bigint")).alias("storage_date"),
        storage["storageTypeSpecificAttributes"]["m"]["DOCUMENT_ID"]["s"].alias("document_id"),
    )


def storage_attributes_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose storageAttributes is not the single entry of storageAttributesList.

    Both are compared as parsed JSON, members that no schema names included.
    """
    documents = parsed(F.col("line"), lambda item: F.try_variant_get(item, f"$.{RESULTS_COLUMN}.l", "array<variant>"))

    def storage(doc: F.Column) -> F.Column:
        listed = F.try_variant_get(doc, "$.m.storageAttributesList", "variant")
        return F.struct(
            F.to_json(member(F.try_variant_get(doc, "$.m", "variant"), "storageAttributes")).alias("single"),
            F.try_variant_get(listed, "$.l", "array<variant>").alias("listed"),
        )

    docs = snap.latest(spark, data_dir).select("request_key", F.posexplode(F.transform(documents, storage)).alias("doc_index", "doc"))
    n = F.size("doc.listed")
    # A variant keeps the members of an object sorted, so equal values have equal text.
    reason = (
        F.when(F.col("doc.listed").isNull(), F.lit("list_absent"))
        .when(n != 1, F.lit("list_length"))
        .when(F.col("doc.single") != F.to_json(F.get("doc.listed", F.lit(0))), F.lit("value_differs"))
    )
    return docs.select(
        "request_key",
        F.col("doc_index").cast("int").alias("doc_index"),
        F.when(F.col("doc.listed").isNotNull(), n).cast("int").alias("list_entries"),
        F.when(F.col("doc.single").isNotNull(), reason).alias("reason"),
    ).filter(F.col("reason").isNotNull())


def empty_vs_absent_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document member: how often it is present, present but empty, or absent.

    Members are read from the raw documents as a map of name to raw JSON, so members outside the
    declared schema are counted too.
    """
    latest = snap.latest(spark, data_dir)
    docs = latest.select(
        F.explode(F.from_json("line", "results struct<l:array<struct<m:map<string,string>>>>")["results"]["l"]).alias("doc")
    )
    # Each document contributes one row per member plus one marker row (null name) that counts it.
    entries = F.concat(
        F.coalesce(F.map_entries("doc.m"), F.array().cast("array<struct<key:string,value:string>>")),
        F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value"))),
    )
    members = docs.select(F.inline(entries)).toDF("member", "raw")
    per_member = members.groupBy("member").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("raw").isin('{"m":{}}', '{"l":[]}')).alias("n_empty"),
    )
    # The document count is one row; joining it on a constant key broadcasts exactly that row
    # instead of gathering every member into one window task.
    n_docs = (
        per_member.filter(F.col("member").isNull())
        .select(F.lit(0).alias("_one"), F.col("n_rows").alias("n_docs"))
    )
    return (
        per_member.filter(F.col("member").isNotNull())
        .withColumn("_one", F.lit(0))
        .join(F.broadcast(n_docs), "_one")
        .select(
            "member",
            F.col("n_rows").alias("n_present"),
            "n_empty",
            (F.col("n_docs") - F.col("n_rows")).alias("n_absent"),
        )
    )


def rename_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every rename rule, with its chain resolved: how many latest items (top-level rules) and
    how many documents and items (document rules) carry the attribute it renames.

    A rule that touches nothing is stale or misspelt; this shows it before a migration runs.  Names
    are counted with one aggregation keyed by (scope, name), combined map-side, and joined to the
    rules, which hold one row per rule.
    """
    from kvshift.operators.rules import resolve_rename_chains
    from kvshift.sources.tables import read_table

    latest = snap.latest(spark, data_dir)
    docs = F.from_json("line", "results struct<l:array<struct<m:map<string,string>>>>")["results"]["l"]
    doc_names = F.transform(
        F.coalesce(docs, F.array().cast("array<struct<m:map<string,string>>>")),
        lambda d: F.coalesce(F.map_keys(d["m"]), F.array().cast("array<string>")),
    )
    per_item = latest.select(F.json_object_keys("line").alias("top"), F.flatten(doc_names).alias("doc"))

    def tally(scope: str, names: F.Column, items: int, documents: int) -> F.Column:
        return F.transform(
            names,
            lambda n: F.struct(
                F.lit(scope).alias("scope"), n.alias("name"), F.lit(items).alias("i"), F.lit(documents).alias("d")
            ),
        )

    tallies = F.concat(
        tally("top", F.coalesce(F.col("top"), F.array().cast("array<string>")), 1, 0),
        tally("results", F.array_distinct("doc"), 1, 0),
        tally("results", F.col("doc"), 0, 1),
    )
    counts = (
        per_item.select(F.inline(tallies))
        .groupBy("scope", "name")
        .agg(F.sum("i").alias("n_items"), F.sum("d").alias("n_documents"))
    )
    chains = resolve_rename_chains(spark, read_table(spark, data_dir, "rename_rules"))
    joined = chains.join(counts, (chains["scope"] == counts["scope"]) & (chains["old_name"] == counts["name"]), "left")
    return joined.select(
        chains["profile"],
        chains["scope"],
        "old_name",
        "final_name",
        "hops",
        "cyclic",
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.when(chains["scope"] == "top", F.lit(None)).otherwise(F.coalesce("n_documents", F.lit(0))).cast("bigint").alias("n_documents"),
    )


def infer_union_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union schema of all exported items as (path, leaf kind, lines having it)."""
    return infer_union_schema(snap.export_lines(spark, data_dir))


def tag_conflict_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute paths whose tagged values carry different type tags on different items."""
    return tag_conflict_paths(snap.export_lines(spark, data_dir))


def declared_tags(dtype: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """``(path, tag)`` of every value that a tagged schema declares, as :func:`found_tags` writes them."""
    for field in dtype.fields:
        below = f"{path}.m.{field.name}" if path else field.name
        yield from _value_tags(field.dataType, below)


def _value_tags(value: DataType, path: str) -> Iterator[tuple[str, str]]:
    for tag in value.fields:
        yield path, tag.name
        if tag.name == "m":
            yield from declared_tags(tag.dataType, path)
        elif tag.name == "l" and isinstance(tag.dataType.elementType, StructType):
            yield from _value_tags(tag.dataType.elementType, f"{path}.l[]")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes and type tags of the export against the declared source schema, before a migration.

    One row per path and tag on either side, with the lines that hold it: ``undeclared`` paths,
    ``retagged`` ones (declared with another tag only), ``unseen`` ones and ``ok``.  The first two flag the run.
    """
    declared = spark.createDataFrame(list(declared_tags(DataType.fromDDL(ITEM_DDL))), "path string, tag string")
    paths = declared.select("path").distinct().withColumn("_path", F.lit(True))
    both = found_tags(snap.export_lines(spark, data_dir)).join(declared.withColumn("_declared", F.lit(True)), ["path", "tag"], "full")
    status = (
        F.when(F.col("_path").isNull(), "undeclared").when(F.col("_declared").isNull(), "retagged")
        .when(F.col("n_lines").isNull(), "unseen").otherwise("ok")
    )
    report = cut_lineage(
        both.join(paths, "path", "left").select("path", "tag", status.alias("status"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"))
    )
    flag_run(report.where("status IN ('undeclared', 'retagged')"), "schema-drift")
    return report


def resolve_rename_chains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final names of rename rules that feed into each other, with cycles flagged."""
    from kvshift.operators.rules import resolve_rename_chains
    from kvshift.sources.tables import read_table

    return resolve_rename_chains(spark, read_table(spark, data_dir, "rename_rules"))
