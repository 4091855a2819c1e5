"""Reshaping nested columns: renames, widening, wrapping, dropping and keeping fields.

Paths are written with dots and ``[]`` for "every element of a list", starting below the column:
``l[].m`` addresses each document map inside a ``results`` column.  All operators work from the
DataFrame's own schema, so they apply to any item shape; a path that does not exist changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, NullType, StringType, StructField, StructType


def split_path(path: str) -> list[str]:
    """``"l[].m"`` -> ``["l", "[]", "m"]``."""
    parts: list[str] = []
    for piece in path.split(".") if path else []:
        name = piece.rstrip("[]")
        if name:
            parts.append(name)
        parts.extend(["[]"] * ((len(piece) - len(name)) // 2))
    return parts


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename top-level columns all at once; names not in ``df`` are ignored.

    A new name is never renamed again (no chaining), and two columns ending with one name raise.
    """
    new_names = [mapping.get(c, c) for c in df.columns]
    if len(set(new_names)) != len(new_names):
        raise ValueError(f"renaming would give duplicate columns: {new_names}")
    return df.toDF(*new_names)


def widen_void(dtype: DataType) -> DataType:
    """Replace the unknown (void) type by string anywhere in a type."""
    if isinstance(dtype, NullType):
        return StringType()
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, widen_void(f.dataType), f.nullable) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(widen_void(dtype.elementType), dtype.containsNull)
    if isinstance(dtype, MapType):
        return MapType(widen_void(dtype.keyType), widen_void(dtype.valueType), dtype.valueContainsNull)
    return dtype


def _rewrite_at(dtype: DataType, parts: list[str], fn: Callable[[DataType], DataType]) -> DataType:
    if not parts:
        return fn(dtype)
    head, rest = parts[0], parts[1:]
    if head == "[]":
        if not isinstance(dtype, ArrayType):
            return dtype
        return ArrayType(_rewrite_at(dtype.elementType, rest, fn), dtype.containsNull)
    if not isinstance(dtype, StructType) or head not in dtype.fieldNames():
        return dtype
    return StructType(
        [
            StructField(f.name, _rewrite_at(f.dataType, rest, fn) if f.name == head else f.dataType, f.nullable)
            for f in dtype.fields
        ]
    )


def _renamed_struct(mapping: dict[str, str]) -> Callable[[DataType], DataType]:
    def rename(dtype: DataType) -> DataType:
        if not isinstance(dtype, StructType):
            return dtype
        names = [mapping.get(f.name, f.name) for f in dtype.fields]
        if len(set(names)) != len(names):
            raise ValueError(f"renaming would give duplicate fields: {names}")
        return StructType([StructField(n, f.dataType, f.nullable) for n, f in zip(names, dtype.fields)])

    return rename


def rename_nested(df: DataFrame, column: str, mapping: dict[str, str], path: str = "", widen: bool = True) -> DataFrame:
    """Rename the fields of the struct at ``path`` inside ``column`` (through lists), all at once.

    Only whole names at that level change; deeper fields and values are untouched.  The new type is
    derived from the column's own type and applied with one positional ``cast``, which stays inside
    generated code.  With ``widen`` the same cast gives void-typed fields the string type.
    """
    old_type = df.schema[column].dataType
    new_type = _rewrite_at(old_type, split_path(path), _renamed_struct(mapping))
    if widen:
        new_type = widen_void(new_type)
    if new_type == old_type:
        return df
    return df.withColumn(column, F.col(column).cast(new_type))


def widen_void_types(df: DataFrame, column: str) -> DataFrame:
    """Give null-typed fields and list elements of ``column`` the string type."""
    old_type = df.schema[column].dataType
    new_type = widen_void(old_type)
    return df if new_type == old_type else df.withColumn(column, F.col(column).cast(new_type))


def wrap_struct(df: DataFrame, column: str, path: list[str], output: str | None = None) -> DataFrame:
    """Nest ``column`` under new struct levels named by ``path`` (outermost first).

    ``wrap_struct(df, "workflowId", ["m", "generateInvoiceGraph"])`` turns W into
    ``{"m": {"generateInvoiceGraph": W}}``.  A null value stays null rather than becoming an empty
    wrapper; an empty struct is a value and is wrapped.
    """
    value = F.col(column)
    built = value
    for name in reversed(path):
        built = F.struct(built.alias(name))
    return df.withColumn(output or column, F.when(value.isNotNull(), built))


def _map_at(expr: Column, dtype: DataType, parts: list[str], fn: Callable[[Column, DataType], Column]) -> Column:
    if not parts:
        return fn(expr, dtype)
    head, rest = parts[0], parts[1:]
    if head == "[]":
        if not isinstance(dtype, ArrayType):
            return expr
        return F.transform(expr, lambda e: _map_at(e, dtype.elementType, rest, fn))
    if not isinstance(dtype, StructType) or head not in dtype.fieldNames():
        return expr
    return expr.withField(head, _map_at(expr[head], dtype[head].dataType, rest, fn))


def map_at_path(df: DataFrame, column: str, path: str, fn: Callable[[Column, DataType], Column]) -> DataFrame:
    """Replace the value at ``path`` of ``column`` by ``fn(value, type)``, through lists; nulls stay null."""
    dtype = df.schema[column].dataType
    parts = split_path(path)
    if not parts:
        return df.withColumn(column, fn(F.col(column), dtype))
    return df.withColumn(column, _map_at(F.col(column), dtype, parts, fn))


def drop_nested(df: DataFrame, column: str, path: str, names: list[str]) -> DataFrame:
    """Remove ``names`` from the struct at ``path`` (the drop list); absent names change nothing."""

    def drop(expr: Column, dtype: DataType) -> Column:
        present = [n for n in names if isinstance(dtype, StructType) and n in dtype.fieldNames()]
        if not present:
            return expr
        if len(present) == len(dtype.fields):
            raise ValueError(f"dropping {present} would leave an empty struct at {column}.{path}")
        return expr.dropFields(*present)

    return map_at_path(df, column, path, drop)


def keep_nested(df: DataFrame, column: str, path: str, names: list[str]) -> DataFrame:
    """Keep only ``names`` in the struct at ``path`` (the keep list); other members are removed."""

    def keep(expr: Column, dtype: DataType) -> Column:
        if not isinstance(dtype, StructType):
            return expr
        gone = [f.name for f in dtype.fields if f.name not in set(names)]
        if not gone:
            return expr
        if len(gone) == len(dtype.fields):
            raise ValueError(f"the keep list {names} keeps nothing at {column}.{path}")
        return expr.dropFields(*gone)

    return map_at_path(df, column, path, keep)
