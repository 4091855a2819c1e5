"""Migrating an item as the JSON object it is, so that members nobody declared arrive too.

A declared schema reads only what it names.  Here the rules of a profile are applied to the members of
the parsed line, whatever they are: members named by a rule are renamed, dropped or rebuilt, all others
are copied as they stand, at every level.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvshift.operators.nested import rename_columns
from kvshift.plans.profiles import RESULTS_COLUMN, Profile

MEMBER = '"[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+"'
"""A JSON string.  Matching strings whole keeps their contents from being taken for members."""


def members(value: Column) -> Column:
    """The members of a parsed object by name; null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def edit_member(value: Column, name: str, edit: Callable[[Column], Column]) -> Column:
    """An object with one member replaced by ``edit`` of it; other values are unchanged."""
    edited = F.transform_values(members(value), lambda k, v: F.when(k == name, edit(v)).otherwise(v))
    return F.coalesce(F.to_variant_object(edited), value)


def edit_elements(value: Column, edit: Callable[[Column], Column]) -> Column:
    """A list with every element replaced by ``edit`` of it; other values are unchanged."""
    return F.coalesce(F.to_variant_object(F.transform(F.try_variant_get(value, "$", "array<variant>"), edit)), value)


def rename_members(found: Column, names: dict[str, str]) -> Column:
    """Members under their new names, all at once; two members that end with one name raise an error."""
    if not names:
        return found
    table = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    return F.transform_keys(found, lambda k, v: F.coalesce(F.try_element_at(table, k), k))


def once(value: Column, read: Callable[[Column], Column]) -> Column:
    """``read`` of a value, which is computed once however often ``read`` uses it."""
    return F.get(F.transform(F.array(value), read), F.lit(0))


def parsed(text: Column, read: Callable[[Column], Column]) -> Column:
    """``read`` of the parsed text."""
    return once(F.try_parse_json(text), read)


def member(value: Column, name: str) -> Column:
    """A member of a parsed object; null where it is absent or a JSON null."""
    found = F.try_variant_get(value, f"$['{name}']", "variant")
    return F.when(~F.is_variant_null(found), found)


def edit_documents(results: Column, edit: Callable[[Column], Column]) -> Column:
    """The results value with the member map of every document replaced by ``edit`` of it.

    A list of tagged maps is read and rebuilt at once, any other value level by level.
    """

    def whole(found: Column) -> Column:
        lost = lambda l: l.isNull() | F.exists(l, lambda d: d.isNull() | F.exists(F.map_values(d), lambda m: m.isNull()))
        return ~F.exists(F.map_values(found), lost)

    def edited(found: Column) -> Column:
        tagged = lambda d: F.transform_values(d, lambda k, m: F.when(k == "m", edit(m)).otherwise(m))
        return F.transform_values(found, lambda k, l: F.when(k == "l", F.transform(l, tagged)).otherwise(l))

    def document(value: Column) -> Column:
        return F.coalesce(F.to_variant_object(edit(members(value))), value)

    lists = F.try_variant_get(results, "$", "map<string,array<map<string,map<string,variant>>>>")
    at_once = once(lists, lambda found: F.when(whole(found), F.to_variant_object(edited(found))))
    return F.coalesce(at_once, edit_member(results, "l", lambda l: edit_elements(l, lambda d: edit_member(d, "m", document))))


def profile_members(found: Column, profile: Profile) -> Column:
    """A document's members after the drop list, the keep list and the renames of a profile."""
    if profile.document_drops:
        found = F.map_filter(found, lambda k, v: ~k.isin(*profile.document_drops))
    if profile.document_keeps:
        found = F.map_filter(found, lambda k, v: k.isin(*profile.document_keeps))
    return rename_members(found, profile.document_renames)


def wrap_workflow(value: Column) -> Column:
    return F.when(value.isNotNull(), F.to_variant_object(F.struct(F.struct(value.alias("generateInvoiceGraph")).alias("m"))))


def join_version(use_case: Column, version: Column) -> Column:
    """The use case's text with the version's number behind a colon."""
    number = F.try_variant_get(version, "$.n", "string")
    joined = lambda text: F.concat(F.try_variant_get(text, "$", "string"), F.lit(":"), number).cast("variant")
    return edit_member(use_case, "s", joined)


def open_columns(items: DataFrame, names: list[str], line: Column | str = "line") -> DataFrame:
    """The items with a variant column for each named attribute, null where an item lacks it.

    A column holds whatever its attribute holds, so no member of it is lost for want of a schema.
    """
    fields = F.transform(F.array(F.try_parse_json(line)), lambda v: F.struct(*(member(v, n).alias(n) for n in names)))
    return items.select("*", F.inline(fields))


def migrate_columns(items: DataFrame, profile: Profile) -> DataFrame:
    """Items with a variant column per attribute under a profile: columns of target items.

    Every row and column is kept.
    """
    edits = {
        RESULTS_COLUMN: lambda: edit_documents(F.col(RESULTS_COLUMN), lambda found: profile_members(found, profile)),
        "workflowId": lambda: wrap_workflow(F.col("workflowId")),
        "useCaseId": lambda: join_version(F.col("useCaseId"), F.col("version")),
    }
    changed = items.withColumns({name: edit() for name, edit in edits.items() if name in items.columns})
    return rename_columns(changed, profile.top_renames)


def renames_collide(line: Column, profile: Profile) -> Column:
    """Whether a rename of the profile would give an item, or a document, two members of one name."""

    def collide(found: Column, names: dict[str, str]) -> Column:
        table = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
        after = F.transform(F.map_keys(found), lambda k: F.coalesce(F.try_element_at(table, k), k))
        return F.coalesce(F.size(F.array_distinct(after)) < F.size(after), F.lit(False))

    def any_level(item: Column) -> Column:
        found = F.lit(False)
        if profile.top_renames:
            found = found | collide(members(item), profile.top_renames)
        if profile.document_renames:
            documents = F.try_variant_get(item, f"$.{RESULTS_COLUMN}.l", "array<variant>")
            in_document = lambda d: collide(F.try_variant_get(d, "$.m", "map<string,variant>"), profile.document_renames)
            found = found | F.coalesce(F.exists(documents, in_document), F.lit(False))
        return found

    # Only items that already use a new name can collide; few do, so few are parsed for this.
    new = {b for names in (profile.top_renames, profile.document_renames) for a, b in names.items() if a != b}
    used = [line.contains(f'"{name}"') for name in sorted(new)]
    suspect = used[0] if used else F.lit(False)
    for u in used[1:]:
        suspect = suspect | u
    return F.when(suspect, parsed(line, any_level)).otherwise(F.lit(False))


def without_nulls(text: Column) -> Column:
    """JSON text with every member left out whose value is null."""
    emptied = F.regexp_replace(text, f"({MEMBER})(?!:null[,}}])|{MEMBER}:null,?", "$1")
    return F.when(text.contains(":null"), F.regexp_replace(emptied, f"({MEMBER})|,(?=}})", "$1")).otherwise(text)


def migrate_item(line: Column, profile: Profile) -> Column:
    """A valid item's line as ``struct<json, members>``: its target item and that one's top-level names.

    For profiles that keep unlisted attributes.  Null members are left out at every depth; empty maps and
    lists stay.  A null line gives nulls.
    """

    def migrate(item: Column) -> Column:
        def attribute(name: Column, value: Column) -> Column:
            documents = edit_documents(value, lambda found: profile_members(found, profile))
            use_case = join_version(value, F.try_variant_get(item, "$.version", "variant"))
            return F.when(name == RESULTS_COLUMN, documents).when(name == "workflowId", wrap_workflow(value)).when(name == "useCaseId", use_case).otherwise(value)

        present = F.map_filter(members(item), lambda k, v: ~F.is_variant_null(v))
        return rename_members(F.transform_values(present, attribute), profile.top_renames)

    return once(parsed(line, migrate), lambda t: F.struct(once(F.to_json(t), without_nulls).alias("json"), F.map_keys(t).alias("members")))
