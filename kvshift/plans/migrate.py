"""The migration itself: source items to target items, and the file-to-file run.

Transform order follows the original job: wrap the workflow map, join use case and version,
rename document members (widening void types in the same cast), rename top-level attributes.
The final profile first drops the drop list from every document.  All steps are projections, so a
migration of already-deduplicated items has no shuffle.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from kvshift.functions.tagged import concat_attributes, null_pattern_id
from kvshift.operators.nested import drop_nested, keep_nested, rename_columns, rename_nested, wrap_struct
from kvshift.operators.json_nodes import known_members, merge_members, with_nested_nulls
from kvshift.operators.selection import select_contract
from kvshift.plans.profiles import DOCUMENT_PATH, RESULTS_COLUMN, Profile, TargetContract
from kvshift.plans.raw_items import migrate_columns, migrate_item, open_columns, renames_collide
from kvshift.session import new_run_dir
from kvshift.sinks.json_lines import render_nested_nulls
from kvshift.sources.catalog import read_catalog_table
from kvshift.sources.export import classify_lines, latest_order
from kvshift.sources.schema import ITEM_DDL

WORKFLOW_COLUMN = "workflowId"
WORKFLOW_WRAP = ["m", "generateInvoiceGraph"]
USE_CASE_COLUMN = "useCaseId"
USE_CASE_PARTS = [("useCaseId", "s"), ("version", "n")]


def wrap_workflow(df: DataFrame) -> DataFrame:
    return wrap_struct(df, WORKFLOW_COLUMN, WORKFLOW_WRAP) if WORKFLOW_COLUMN in df.columns else df


def concat_use_case_version(df: DataFrame) -> DataFrame:
    return concat_attributes(df, USE_CASE_COLUMN, USE_CASE_PARTS, ":")


def migrate_items(items: DataFrame, profile: Profile) -> DataFrame:
    """Source items (one top-level column per attribute) to target items under ``profile``.

    Every row is kept; columns not named by any rule are kept too (the script profile's writer
    projects onto the target contract afterwards).
    """
    df = items
    if profile.document_drops and RESULTS_COLUMN in df.columns:
        df = drop_nested(df, RESULTS_COLUMN, DOCUMENT_PATH, list(profile.document_drops))
    if profile.document_keeps and RESULTS_COLUMN in df.columns:
        df = keep_nested(df, RESULTS_COLUMN, DOCUMENT_PATH, list(profile.document_keeps))
    df = wrap_workflow(df)
    df = concat_use_case_version(df)
    if RESULTS_COLUMN in df.columns:
        df = rename_nested(df, RESULTS_COLUMN, profile.document_renames, DOCUMENT_PATH, widen=True)
    return rename_columns(df, profile.top_renames)


def shape_target(migrated: DataFrame, profile: Profile, contract: TargetContract | None) -> DataFrame:
    """Apply the profile's column policy: the script profile keeps only the contract's columns."""
    if profile.keep_unlisted or contract is None:
        return migrated
    return select_contract(migrated, list(contract.mandatory), [c for c, _ in contract.optional])


@dataclass
class MigrationResult:
    output: str
    items_path: str
    quarantine_path: str
    log_path: str
    stages: list[dict]


def _routing_key() -> F.Column:
    # Valid lines group by their key; each invalid line forms its own group, so invalid lines
    # never pile up in one task.
    return F.when(F.col("reason").isNull(), F.concat(F.lit("k"), F.col("request_key"))).otherwise(
        F.concat(F.lit("q"), F.col("file_name"), F.lit("\u0000"), F.col("line_no").cast("string"))
    )


def latest_or_invalid(lines: DataFrame, read_obs: Observation | None = None) -> DataFrame:
    """The latest valid line of every key and all invalid lines with their ``reason``, in one shuffle."""
    classified = classify_lines(lines)
    if read_obs is not None:
        classified = classified.observe(
            read_obs,
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reason").isNull()).alias("valid"),
        )
    routed = classified.select(
        "file_name", "line_no", "line", "reason", "request_key", "state", "version_text", "last_updated_text"
    )
    w = Window.partitionBy(_routing_key()).orderBy(*latest_order())
    return routed.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def _to_migrate(
    lines: DataFrame, profile: Profile, drop_states: tuple[str, ...], read_obs: Observation | None, key_obs: Observation | None
) -> DataFrame:
    """The latest item of every key and all invalid lines, without items in a state to drop.

    An item in which a rename would give two members one name is set aside as invalid too.
    """
    valid = F.col("reason").isNull()
    dropped = valid & F.col("state").isin(*drop_states) if drop_states else F.lit(False)
    ranked = latest_or_invalid(lines, read_obs)
    if key_obs is not None:
        ranked = ranked.observe(key_obs, F.count_if(valid).alias("keys"), F.count_if(dropped).alias("dropped"))
    collision = F.when(valid & renames_collide(F.col("line"), profile), F.lit("name_collision"))
    return ranked.filter(~dropped).withColumn("reason", F.coalesce("reason", collision))


def plan_sparse_output(
    lines: DataFrame,
    profile: Profile,
    contract: TargetContract | None,
    drop_states: tuple[str, ...] = (),
    read_obs: Observation | None = None,
    write_obs: Observation | None = None,
    key_obs: Observation | None = None,
) -> DataFrame:
    """Target items and quarantined lines as ``output, value``, in one scan and one shuffle.

    For profiles that keep unlisted attributes: items keep every member that no rule drops.
    """
    valid = F.col("reason").isNull()
    rows = _to_migrate(lines, profile, drop_states, read_obs, key_obs)
    rows = rows.withColumn("_item", F.when(valid, migrate_item(F.col("line"), profile)))
    if write_obs is not None:
        mandatory = F.array(*(F.lit(c) for c in contract.mandatory)) if contract else F.array().cast("array<string>")
        lacking = F.size(F.array_except(mandatory, F.col("_item.members"))) > 0
        rows = rows.observe(write_obs, F.count_if(valid).alias("written"), F.count_if(valid & lacking).alias("null_mandatory"))
    return rows.select(
        F.when(valid, "items").otherwise("quarantine").alias("output"),
        F.when(valid, F.col("_item.json")).otherwise(F.to_json(F.struct("file_name", "line_no", "reason", "line"))).alias("value"),
    )


def contract_items(rows: DataFrame, profile: Profile, contract: TargetContract, line: Column | None = None) -> DataFrame:
    """Add a variant column for each column of the contract: the row's line migrated under a profile.

    Attributes outside the contract are dropped; inside its columns, every member is kept.  Other columns
    of ``rows`` are carried in the struct ``row``.  ``line`` is the text to migrate, ``row.line`` unless given.
    """
    old_names = {new: old for old, new in profile.top_renames.items()}
    sources = {old_names.get(c, c): c for c in contract.columns} | dict.fromkeys(["useCaseId", "version"])
    opened = open_columns(rows.select(F.struct(*rows.columns).alias("row")), list(sources), F.col("row.line") if line is None else line)
    return select_contract(migrate_columns(opened, profile), ["row", *contract.mandatory], [c for c, _ in contract.optional])


def plan_contract_output(
    lines: DataFrame,
    profile: Profile,
    contract: TargetContract,
    drop_states: tuple[str, ...] = (),
    read_obs: Observation | None = None,
    write_obs: Observation | None = None,
    key_obs: Observation | None = None,
) -> DataFrame:
    """Target items and quarantined lines as ``output, null_pattern, value``, in one scan and one shuffle.

    For profiles that keep the contract's columns only.
    """
    valid = F.col("row.reason").isNull()
    rows = contract_items(_to_migrate(lines, profile, drop_states, read_obs, key_obs), profile, contract, F.when(valid, F.col("row.line")))
    if write_obs is not None:
        lacking = F.greatest(*(F.col(c).isNull() for c in contract.mandatory), F.lit(False))
        rows = rows.observe(write_obs, F.count_if(valid).alias("written"), F.count_if(valid & lacking).alias("null_mandatory"))
    rejected = F.to_json(F.struct("row.file_name", "row.line_no", "row.reason", "row.line"))
    return rows.select(
        F.when(valid, "items").otherwise("quarantine").alias("output"),
        F.when(valid, null_pattern_id(list(contract.optional))).alias("null_pattern"),
        F.when(valid, render_nested_nulls(rows, contract.columns)).otherwise(rejected).alias("value"),
    )


def run_catalog_migration(
    spark: SparkSession, database: str, table: str, output: str, profile: Profile, contract: TargetContract
) -> MigrationResult:
    """Migrate every row of a catalog table, named by database and table, and write it as :func:`run_migration` does.

    The table has one column per top-level attribute; no row is left out, copies included.  A table that
    cannot be read fails the run before anything is written; a later failure is logged, then raised.
    """
    started = time.time()
    items = read_catalog_table(spark, database, table)
    stages = [{"stage": "read", "status": "ok", "seconds": time.time() - started}]
    stage, started = "transform", time.time()
    counts = Observation("catalog")
    try:
        opened = items.select(*(_as_variant(f.name, f.dataType) for f in items.schema.fields))
        target = select_contract(migrate_columns(opened, profile), list(contract.mandatory), [c for c, _ in contract.optional])
        rows = target.select(
            F.lit("items").alias("output"),
            null_pattern_id(list(contract.optional)).alias("null_pattern"),
            render_nested_nulls(target, contract.columns).alias("value"),
        ).observe(counts, F.count(F.lit(1)).alias("rows"))
        spelled = spell_out_nested_nulls(rows, profile, new_run_dir(spark, "staged-items"))
        stages.append({"stage": stage, "status": "ok", "rows_out": counts.get["rows"], "seconds": time.time() - started})
        stage, started = "write", time.time()
        spelled.write.mode("errorifexists").partitionBy("output", "null_pattern").text(output)
        stages.append({"stage": stage, "status": "ok", "rows_out": counts.get["rows"], "seconds": time.time() - started})
    except Exception as exc:
        _write_log(spark, output, [*stages, {"stage": stage, "status": "failed", "error": str(exc)}])
        raise
    return MigrationResult(output, f"{output}/output=items", f"{output}/output=quarantine", _write_log(spark, output, stages), stages)


def _as_variant(name: str, dtype: DataType) -> Column:
    column = F.col(f"`{name}`")
    if isinstance(dtype, (StructType, ArrayType, MapType)):
        return F.to_variant_object(column).alias(name)
    return (column if isinstance(dtype, VariantType) else column.cast("variant")).alias(name)


def spell_out_nested_nulls(items: DataFrame, profile: Profile, staged: str, value_col: str = "value") -> DataFrame:
    """Written items whose nested objects name every member that the items have anywhere, null where absent.

    The members of all items must be known before the first can be written, so the items are first saved in
    the folder ``staged``.  Members that the declared source schema names count as known.
    """
    items.write.mode("errorifexists").parquet(staged)
    saved = items.sparkSession.read.schema(items.schema).parquet(staged)
    known = known_members(saved.filter(F.col("output") == "items"), value_col)
    declared = migrate_items(items.sparkSession.createDataFrame([], ITEM_DDL), profile).schema
    spelled = with_nested_nulls(F.col(value_col), merge_members(known, declared))
    return saved.withColumn(value_col, F.when(F.col("output") == "items", spelled).otherwise(F.col(value_col)))


def run_migration(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    profile: Profile,
    contract: TargetContract,
    drop_states: tuple[str, ...] = (),
) -> MigrationResult:
    """Read, transform and write one migration; profiles that keep unlisted attributes take a single pass.

    Output layout under ``output``:

    * ``output=items/`` — target items as JSON lines.  The script profile nests one folder per null
      pattern (``null_pattern=<p>/``) and spells out nested nulls; the final profile omits nulls at
      every depth.
    * ``output=quarantine/`` — invalid lines with file, line number and reason.
    * ``_stage_log/`` — one JSON row per stage with status, row counts and duration.

    Counts are gathered by observation during the one write, with no extra pass.  A failing stage
    is logged and then raised.
    """
    stages: list[dict] = []
    read_obs, write_obs, key_obs = Observation("read"), Observation("write"), Observation("keys")
    started = time.time()
    stage = "read"
    try:
        lines.schema  # resolves the source
        stage_times = {"read": time.time() - started}
        stage = "transform"
        t0 = time.time()
        observed = (drop_states, read_obs, write_obs, key_obs)
        if profile.keep_unlisted:
            out = plan_sparse_output(lines, profile, contract, *observed)
            folders = ["output"]
        else:
            planned = plan_contract_output(lines, profile, contract, *observed)
            out = spell_out_nested_nulls(planned, profile, new_run_dir(spark, "staged-items"))
            folders = ["output", "null_pattern"]
        stage_times["transform"] = time.time() - t0
        stage = "write"
        t0 = time.time()
        out.write.mode("errorifexists").partitionBy(*folders).text(output)
        stage_times["write"] = time.time() - t0
    except Exception as exc:
        stages.append({"stage": stage, "status": "failed", "error": str(exc)})
        _write_log(spark, output, stages)
        raise
    r, wr, k = read_obs.get, write_obs.get, key_obs.get
    stages = [
        {"stage": "read", "status": "ok", "rows_in": r["lines"], "rows_out": r["valid"],
         "null_mandatory": None, "seconds": stage_times["read"]},
        {"stage": "transform", "status": "ok", "rows_in": r["valid"], "rows_out": wr["written"],
         "null_mandatory": None, "seconds": stage_times["transform"], "keys": k["keys"],
         "dropped_by_state": k["dropped"] if drop_states else 0},
        {"stage": "write", "status": "ok", "rows_in": wr["written"], "rows_out": wr["written"],
         "null_mandatory": wr["null_mandatory"], "seconds": stage_times["write"]},
    ]
    log_path = _write_log(spark, output, stages)
    return MigrationResult(
        output=output,
        items_path=f"{output}/output=items",
        quarantine_path=f"{output}/output=quarantine",
        log_path=log_path,
        stages=stages,
    )


STAGE_LOG_DDL = (
    "stage string, status string, rows_in bigint, rows_out bigint, null_mandatory bigint, seconds double, "
    "keys bigint, dropped_by_state bigint, error string"
)


def _write_log(spark: SparkSession, output: str, stages: list[dict]) -> str:
    path = f"{output}/_stage_log"
    rows = [json.dumps(s) for s in stages]
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path


def read_stage_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(STAGE_LOG_DDL).json(log_path)


def migrate_lines(df: DataFrame, profile: Profile, contract: TargetContract | None, line_col: str = "line") -> DataFrame:
    """Add ``item_json``: each row's line migrated under ``profile``, without nulls under a sparse profile.

    Rows without a line get a null ``item_json``; every other column is carried through unchanged.
    The line must hold a valid item (see :func:`kvshift.sources.export.classify_lines`).
    """
    if profile.keep_unlisted or contract is None:
        return df.withColumn("item_json", migrate_item(F.col(line_col), profile)["json"])
    items = contract_items(df, profile, contract, F.col(f"row.{line_col}"))
    rendered = F.when(F.col(f"row.{line_col}").isNotNull(), render_nested_nulls(items, contract.columns))
    return items.select("row.*", rendered.alias("item_json"))


def _escape(name: str) -> str:
    import re

    return re.escape(name)


def source_to_target_path_rules(profile: Profile) -> list[tuple[str, str]]:
    """Regular-expression rules that map flattened source leaf paths to their migrated paths.

    Document members are renamed first (inside ``results.l[i].m``), then the workflow map is
    re-nested, then top-level names are renamed.
    """
    end = r"(?=[.\[]|$)"
    rules: list[tuple[str, str]] = []
    for old, new in profile.document_renames.items():
        if old != new:
            rules.append((rf"^{_escape(RESULTS_COLUMN)}\.l\[(\d+)\]\.m\.{_escape(old)}{end}", f"{RESULTS_COLUMN}.l[$1].m.{new}"))
    wrapped = profile.top_renames.get(WORKFLOW_COLUMN, WORKFLOW_COLUMN)
    rules.append((rf"^{_escape(WORKFLOW_COLUMN)}\.m{end}", f"{wrapped}.m.generateInvoiceGraph.m"))
    for old, new in profile.top_renames.items():
        if old != new and old != WORKFLOW_COLUMN:
            rules.append((rf"^{_escape(old)}{end}", new))
    return rules
