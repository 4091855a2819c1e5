"""File-to-file migrations of the export snapshot and the checks of what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvshift.functions.tagged import null_pattern_id
from kvshift.operators.accounting import account_for_fields, expected_fingerprint, written_fingerprint
from kvshift.operators.reconcile import reconcile_fingerprints, reconcile_texts, reconciliation_report
from kvshift.operators.selection import exclude_null_pattern, filter_null_pattern, null_pattern_counts, sql_over_view
from kvshift.plans import snapshot as snap
from kvshift.plans.migrate import (
    contract_items, migrate_lines, read_stage_log, run_catalog_migration, run_migration, spell_out_nested_nulls,
)
from kvshift.plans.raw_items import open_columns
from kvshift.plans.report_jobs import file_statuses
from kvshift.session import cut_lineage, new_run_dir
from kvshift.sinks.flags import flag_run
from kvshift.sources.catalog import register_table
from kvshift.sources.export import latest_per_key, valid_items
from kvshift.sources.tables import collect_config
from kvshift.sources.typed_json import read_typed_json
from kvshift.sinks.json_lines import read_lines, render_nested_nulls, write_by_null_pattern, write_if_nonempty

NULL_PATTERN_PARAMETER = 30


def _migrate(spark: SparkSession, data_dir: str, profile_name: str, drop_states: tuple[str, ...] = ()):
    return run_migration(
        spark,
        snap.export_lines(spark, data_dir),
        new_run_dir(spark, f"migrate-{profile_name}"),
        snap.profile(spark, data_dir, profile_name),
        snap.contract(spark, data_dir),
        drop_states,
    )


def _script_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The script profile's target items, not yet written: a variant column per column of the contract."""
    latest = snap.latest(spark, data_dir).select("request_key", "line")
    return contract_items(latest, snap.profile(spark, data_dir, "script"), snap.contract(spark, data_dir))


def _final_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final profile's target items, not yet written, as ``request_id, item_json``."""
    latest = snap.latest(spark, data_dir).select(F.col("request_key").alias("request_id"), "line")
    return migrate_lines(latest, snap.profile(spark, data_dir, "final"), None).drop("line")


def _top_members(text: F.Column) -> F.Column:
    return F.array_sort(F.json_object_keys(text))


def migrate_snapshot_final_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-profile migration written as sparse JSON lines; returns the written items."""
    result = _migrate(spark, data_dir, "final")
    written = read_lines(spark, result.items_path)
    return written.select(F.get_json_object("value", "$.RequestId.s").alias("request_id"), F.col("value").alias("item_json"))


def reconcile_migrated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the final-profile migration, read back what it wrote and reconcile it with the raw lines of
    the latest valid export items: one report row of row counts and keys per status.

    What each item must become is worked out from its raw line apart from the migration, so a lost
    or repeated output file, a lost member, a member written as null and a changed value all show.  One
    shuffle of (key, side, fingerprint) tuples, no join of items.
    """
    result = _migrate(spark, data_dir, "final")
    profile = snap.profile(spark, data_dir, "final")
    expected = snap.latest(spark, data_dir).select(F.col("request_key").alias("key"), expected_fingerprint(F.col("line"), profile).alias("fp"))
    written = read_lines(spark, result.items_path).select(
        F.get_json_object("value", "$.RequestId.s").alias("key"), written_fingerprint(F.col("value"), nulls_count=True).alias("fp")
    )
    return reconciliation_report(reconcile_fingerprints(expected.select("key", "fp.*"), written.select("key", "fp.*")))


def account_for_source_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the final-profile migration and trace every value of the raw lines into what it wrote.

    One row per attribute path of the latest items, with its target path (null if dropped), its number
    of values and how many of them stand in their place.  A kept path that lost values fails the run.
    """
    result = _migrate(spark, data_dir, "final")
    written = read_lines(spark, result.items_path).select(F.get_json_object("value", "$.RequestId.s").alias("request_key"), F.col("value").alias("written"))
    pairs = snap.latest(spark, data_dir).select("request_key", "line").join(written.dropDuplicates(["request_key"]), "request_key", "left")
    fields = cut_lineage(account_for_fields(pairs, snap.profile(spark, data_dir, "final")))
    lost = fields.filter("target_path IS NOT NULL AND n_arrived < n_source").first()
    if lost is not None:
        raise RuntimeError(f"the migration lost values of {lost['path']}: {lost['n_arrived']} of {lost['n_source']} arrived")
    return fields


def read_typed_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final-profile items as sparse JSON lines, scan them back with their union schema,
    write them again from the columns read and reconcile both texts by key: one report row.

    Proves the sink and the scan agree on absent, null and empty values: an absent member reads
    back as null, and empty maps and lists read back empty, not null.
    """
    out = new_run_dir(spark, "round-trip")
    _final_items(spark, data_dir).select(F.col("item_json").alias("value")).write.text(out)
    key = F.get_json_object("value", "$.RequestId.s").alias("key")
    again = read_typed_json(spark, out).select(F.to_json(F.struct("*")).alias("value"))
    return reconciliation_report(reconcile_texts(read_lines(spark, out).select(key, "value"), again.select(key, "value")))


def migrate_snapshot_final_drop_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-profile migration of the items whose state is not exactly COMPLETE."""
    result = _migrate(spark, data_dir, "final", drop_states=("COMPLETE",))
    written = read_lines(spark, result.items_path)
    return written.select(
        F.get_json_object("value", "$.RequestId.s").alias("request_id"),
        F.get_json_object("value", "$.RequestState.s").alias("request_state"),
        F.col("value").alias("item_json"),
    )


def migrate_snapshot_script_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script-profile migration written to one folder per null pattern; returns the written items."""
    return _script_output(spark, _migrate(spark, data_dir, "script").items_path)


def _script_output(spark: SparkSession, path: str) -> DataFrame:
    return read_lines(spark, path, "value string, null_pattern int").select(
        F.get_json_object("value", "$.RequestId.s").alias("request_id"),
        F.col("null_pattern").cast("int").alias("null_pattern"),
        F.col("value").alias("item_json"),
    )


def migrate_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the valid export items as they stand in the catalog, under the script profile.

    The table has a column per top-level attribute that any item has.  Every row of it is migrated: repeated
    keys and identical copies are all kept.
    """
    valid = snap.classified_lines(spark, data_dir).where("reason IS NULL").select("line")
    names = collect_config(valid.select(F.explode(F.json_object_keys("line")).alias("name")).distinct())
    items = open_columns(valid, sorted(r["name"] for r in names)).drop("line")
    table = "items_" + new_run_dir(spark, "t").rsplit("-", 1)[-1]
    database, table = register_table(spark, items, database="kvshift_exports", table=table)
    result = run_catalog_migration(
        spark, database, table, new_run_dir(spark, "migrate-catalog"), snap.profile(spark, data_dir, "script"), snap.contract(spark, data_dir)
    )
    return _script_output(spark, result.items_path)


def migrate_verified_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-profile migration of the export files that agree with their manifest entry.

    Lines of other files are held back, and these files flag the run.  Each key is ``current``, ``outdated``
    if a held-back file has a later item of it than the one migrated, or ``held`` if only such files have it.
    """
    files = cut_lineage(file_statuses(spark, data_dir).select("file_name", "status"))
    flag_run(files.where("status <> 'ok'"), "held-back-files")
    verified = files.select("file_name", (F.col("status") == "ok").alias("verified"))
    valid = valid_items(snap.export_lines(spark, data_dir)).select("file_name", "request_key", "version_text", "last_updated_text", "line")
    # At most two items of a key go on: its latest verified one and its latest one held back.
    latest = latest_per_key(valid.join(verified, "file_name"), "request_key", "verified")
    rank = F.struct(F.col("version_text").try_cast("decimal(38,0)"), F.col("last_updated_text").try_cast("decimal(38,0)"), F.col("line"))
    keys = latest.groupBy("request_key").agg(
        F.max(F.when(F.col("verified"), rank)).alias("kept"), F.max(F.when(~F.col("verified"), rank)).alias("held")
    )
    status = F.when(F.col("kept").isNull(), "held").when(F.col("held") > F.col("kept"), "outdated").otherwise("current")
    planned = keys.select(F.col("request_key").alias("request_id"), status.alias("status"), F.col("kept.line").alias("line"))
    items = cut_lineage(migrate_lines(planned, snap.profile(spark, data_dir, "final"), None).drop("line"))
    items.where("item_json IS NOT NULL").select("item_json").write.text(new_run_dir(spark, "migrate-verified"))
    return items


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage log of one final-profile run, gathered while it ran and stored beside its output."""
    result = _migrate(spark, data_dir, "final")
    return read_stage_log(spark, result.log_path).select(
        "stage", "status", "rows_in", "rows_out", "null_mandatory", "seconds"
    )


def _written_members(spark: SparkSession, path: str) -> DataFrame:
    return read_lines(spark, path).select(
        F.get_json_object("value", "$.RequestId.s").alias("request_id"),
        _top_members(F.col("value")).alias("top_members"),
        F.col("value").alias("line_json"),
    )


def write_json_nested_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script-profile items written as JSON lines in which nested objects spell out what they lack."""
    out = new_run_dir(spark, "nested-nulls")
    items = _script_items(spark, data_dir)
    columns = snap.contract(spark, data_dir).columns
    rendered = items.select(F.lit("items").alias("output"), render_nested_nulls(items, columns).alias("value"))
    spelled = spell_out_nested_nulls(rendered, snap.profile(spark, data_dir, "script"), new_run_dir(spark, "staged-items"))
    spelled.select("value").write.text(out)
    return _written_members(spark, out)


def write_json_sparse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-profile items written as JSON lines without a null at any depth."""
    out = new_run_dir(spark, "sparse")
    _final_items(spark, data_dir).select("item_json").write.text(out)
    return _written_members(spark, out)


def write_by_null_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script-profile items written to one folder per null pattern, in one write."""
    out = new_run_dir(spark, "by-pattern")
    write_by_null_pattern(_script_items(spark, data_dir).drop("row"), out, list(snap.contract(spark, data_dir).optional))
    written = read_lines(spark, out, "value string, null_pattern int")
    return written.select(
        F.get_json_object("value", "$.RequestId.s").alias("request_id"),
        F.col("null_pattern").cast("int").alias("null_pattern"),
        _top_members(F.col("value")).alias("top_members"),
    )


def write_if_nonempty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 32 null patterns: rows written for each, and whether a non-empty data file exists.

    One partitioned write replaces 32 probes and 32 writes: a pattern without rows gets no folder.
    Files are listed with the binary-file source, reading sizes only.
    """
    out = new_run_dir(spark, "if-nonempty")
    con = snap.contract(spark, data_dir)
    write_if_nonempty(_script_items(spark, data_dir).drop("row"), lambda items: write_by_null_pattern(items, out, list(con.optional)))
    n_patterns = 1 << len(con.optional)
    rows = read_lines(spark, out, "value string, null_pattern int").groupBy(F.col("null_pattern").cast("int").alias("null_pattern")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(out)
        .select(F.col("null_pattern").cast("int").alias("null_pattern"), "length")
        .groupBy("null_pattern")
        .agg(F.max("length").alias("max_len"))
    )
    patterns = spark.range(n_patterns).select(F.col("id").cast("int").alias("null_pattern"))
    return (
        patterns.join(rows, "null_pattern", "left")
        .join(files, "null_pattern", "left")
        .select(
            "null_pattern",
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.col("max_len") > 0, F.lit(False)).alias("has_files"),
        )
    )


def _text(column: str) -> F.Column:
    """The string that a tagged column holds."""
    return F.try_variant_get(column, "$.s", "string")


def filter_null_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items that have index1 and no other optional column, without the columns they lack."""
    kept = filter_null_pattern(_script_items(spark, data_dir), list(snap.contract(spark, data_dir).optional), NULL_PATTERN_PARAMETER)
    present = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in kept.columns if c != "row"]))
    return kept.select("row.request_key", _text("index1").alias("index1"), F.array_sort(present).alias("top_members")).withColumnRenamed(
        "request_key", "request_id"
    )


def exclude_null_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items that :func:`filter_null_pattern_job` leaves, whole and with their null pattern."""
    con = snap.contract(spark, data_dir)
    rest = exclude_null_pattern(_script_items(spark, data_dir), list(con.optional), NULL_PATTERN_PARAMETER)
    return rest.select(
        F.col("row.request_key").alias("request_id"),
        null_pattern_id(list(con.optional)).alias("null_pattern"),
        render_nested_nulls(rest, con.columns).alias("item_json"),
    )


def null_pattern_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many items have each null pattern of the optional columns."""
    return null_pattern_counts(_script_items(spark, data_dir), list(snap.contract(spark, data_dir).optional))


def migration_null_pattern_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per null pattern: rows the script-profile migration wrote into that pattern's folder against
    the rows of the planned target with that pattern, and how many written rows are misfiled.

    A written row is misfiled when the optional members its own JSON lacks give another pattern
    than its folder.  Both sides are aggregated before they meet (at most one row per pattern), so
    the final join is of two small tables whatever the data size.
    """
    con = snap.contract(spark, data_dir)
    optional = list(con.optional)
    result = _migrate(spark, data_dir, "script")
    predicted = null_pattern_counts(_script_items(spark, data_dir), optional).select(
        "null_pattern", F.col("n_items").alias("expected_rows")
    )
    written = read_lines(spark, result.items_path, "value string, null_pattern int").select(
        F.col("null_pattern").cast("int").alias("null_pattern"),
        F.json_object_keys("value").alias("_members"),
    )
    own_pattern = F.lit(0)
    for name, bit in optional:
        own_pattern = own_pattern + F.shiftleft((~F.array_contains("_members", name)).cast("int"), bit)
    per_folder = written.groupBy("null_pattern").agg(
        F.count(F.lit(1)).alias("written_rows"),
        F.count_if(own_pattern.cast("int") != F.col("null_pattern")).alias("misfiled_rows"),
    )
    joined = predicted.join(per_folder, "null_pattern", "full")
    expected_rows = F.coalesce(F.col("expected_rows"), F.lit(0)).cast("bigint")
    written_rows = F.coalesce(F.col("written_rows"), F.lit(0)).cast("bigint")
    misfiled = F.coalesce(F.col("misfiled_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "null_pattern",
        expected_rows.alias("expected_rows"),
        written_rows.alias("written_rows"),
        misfiled.alias("misfiled_rows"),
        ((expected_rows == written_rows) & (misfiled == 0)).alias("ok"),
    )


def sql_over_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target items per request state, by SQL over the migrated items as a view."""
    query = "SELECT RequestState:s::string AS request_state, COUNT(*) AS n_items FROM migrated_items GROUP BY ALL"
    return sql_over_view(spark, _script_items(spark, data_dir), query, "migrated_items")


def with_lacking_pattern(items: DataFrame, optional: list[tuple[str, int]]) -> DataFrame:
    """Add ``pattern``: the sum of the bits of the optional attributes that an item's line lacks or has as null.

    One scan of a line finds all of them.
    """
    if not optional:
        return items.withColumn("pattern", F.lit(0))
    found = [f"_found_{i}" for i in range(len(optional))]
    pattern = sum((F.when(F.col(f).isNull(), 1 << bit).otherwise(0) for f, (_, bit) in zip(found, optional)), F.lit(0))
    return items.select("*", F.json_tuple("line", *(c for c, _ in optional)).alias(*found)).withColumn("pattern", pattern).drop(*found)


def verify_written_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back what the script-profile migration wrote and check every item arrived once, intact,
    in the folder of its own null pattern.

    What each item must become, and in which folder, is worked out from its raw line apart from the
    migration.  The written lines are read as raw text, so no schema hides a member; one written as null
    equals an absent one.
    """
    con = snap.contract(spark, data_dir)
    result = _migrate(spark, data_dir, "script")
    expected = with_lacking_pattern(snap.latest(spark, data_dir).select("request_key", "line"), list(con.optional)).select(
        F.col("request_key").alias("key"),
        expected_fingerprint(F.col("line"), snap.profile(spark, data_dir, "script"), con.columns).alias("fp"),
        "pattern",
    )
    written = read_lines(spark, result.items_path, "value string, null_pattern int")
    actual = written.select(
        F.get_json_object("value", "$.RequestId.s").alias("key"),
        written_fingerprint(F.col("value"), nulls_count=False).alias("fp"),
        F.col("null_pattern").cast("int").alias("pattern"),
    )
    # The pattern goes along with the fingerprint, so that neither side is computed again for it.
    statuses = reconcile_fingerprints(expected.select("key", "fp.*", "pattern"), actual.select("key", "fp.*", "pattern"), place="pattern")
    return statuses.select(F.col("key").alias("request_id"), "status", F.col("in_place").alias("pattern_ok"))


# Write capacity of the target table shared by all loading tasks, in items per second.
LOAD_WRITES_PER_SECOND = 20_000.0
LOAD_WRITERS = 8


def load_target_into_key_value_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the final-profile target items into the key-value table at a bounded rate.

    Returns one report row per writer task: batches, items, write attempts, throttled retries and
    seconds spent.
    """
    from kvshift.sinks.kv_store import FolderStore, load_items

    items = _final_items(spark, data_dir)
    store_path = new_run_dir(spark, "kv-table")
    if "://" in store_path and not store_path.startswith("file:"):
        raise ValueError("the folder-backed store needs a shared file system path")
    store_path = store_path.removeprefix("file:")
    report = load_items(items, lambda: FolderStore(store_path), LOAD_WRITES_PER_SECOND, LOAD_WRITERS)
    return report
