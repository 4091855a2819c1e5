"""Column functions over type-tagged values: concatenation, decoding, encoding, null patterns.

A tagged value is a struct whose fields are type tags: ``s`` (text), ``n`` (number kept as its
digits), ``m`` (map of named members) and ``l`` (list).  Tag levels and name levels alternate, so
the decoder walks the schema by position: a field called ``s`` inside a map is a member name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StringType, StructType

TAGS = ("s", "n", "m", "l")

# Member names whose string values are numbers in the tagged form (encoded as {"n": digits}).
NUMBER_MEMBERS = ("version", "lastUpdatedDate", "retentionPeriodInDays", "storageDate", "ttlEpoch")


def concat_attributes(df: DataFrame, output: str, inputs: list[tuple[str, str]], sep: str = ":") -> DataFrame:
    """Join typed scalars into one typed string: ``{"s":"a"}`` and ``{"n":"3"}`` give ``{"s":"a:3"}``.

    ``inputs`` lists (column, tag) pairs in order.  A missing part raises an error at run time
    instead of producing a partial or null value.
    """
    parts = [F.col(c)[tag] for c, tag in inputs]
    missing = parts[0].isNull()
    for p in parts[1:]:
        missing = missing | p.isNull()
    joined: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            joined.append(F.lit(sep))
        joined.append(p)
    names = ", ".join(c for c, _ in inputs)
    value = F.when(missing, F.raise_error(F.lit(f"cannot concatenate: a value of {names} is missing")))
    return df.withColumn(output, value.otherwise(F.struct(F.concat(*joined).alias("s"))))


def is_tagged(dtype: DataType) -> bool:
    return isinstance(dtype, StructType) and len(dtype.fields) > 0 and all(f.name in TAGS for f in dtype.fields)


def decode_value(expr: Column, dtype: DataType) -> Column:
    """Strip tags from one tagged value, recursively."""
    if not is_tagged(dtype):
        return expr
    names = dtype.fieldNames()
    kinds = [t for t in ("m", "l") if t in names]
    scalars = [t for t in ("s", "n") if t in names]
    if len(kinds) + (1 if scalars else 0) > 1:
        raise ValueError(f"conflicting type tags {names}; find them with the tag conflict report")
    if scalars:
        values = [expr[t] for t in scalars]
        return values[0] if len(values) == 1 else F.coalesce(*values)
    if "m" in names:
        return decode_map(expr["m"], dtype["m"].dataType)
    element = dtype["l"].dataType
    if not isinstance(element, ArrayType):
        return expr["l"]
    if isinstance(element.elementType, NullType):
        return expr["l"].cast(ArrayType(StringType()))
    return F.transform(expr["l"], lambda e: decode_value(e, element.elementType))


def decode_map(expr: Column, dtype: DataType) -> Column:
    """Decode the members of a map level (a struct of named tagged values)."""
    if not isinstance(dtype, StructType) or not dtype.fields:
        return expr
    members = [decode_value(expr[f.name], f.dataType).alias(f.name) for f in dtype.fields]
    return F.when(expr.isNotNull(), F.struct(*members))


def decode_attributes(df: DataFrame, columns: list[str] | None = None, types: dict[str, str] | None = None) -> DataFrame:
    """Strip the tags from whole items, giving plain nested columns.

    Numbers stay text unless ``types`` maps a top-level column to a type to cast it to.
    """
    types = types or {}
    out = []
    for f in df.schema.fields:
        if columns is None or f.name in columns:
            value = decode_value(F.col(f.name), f.dataType)
            if f.name in types:
                value = value.cast(types[f.name])
            out.append(value.alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def encode_value(expr: Column, dtype: DataType, name: str) -> Column:
    """Add tags to one plain value; strings of number members get ``n``, others ``s``."""
    if isinstance(dtype, StructType):
        if not dtype.fields:
            return F.when(expr.isNotNull(), F.struct(expr.alias("m")))
        members = [encode_value(expr[f.name], f.dataType, f.name).alias(f.name) for f in dtype.fields]
        return F.when(expr.isNotNull(), F.struct(F.struct(*members).alias("m")))
    if isinstance(dtype, ArrayType):
        if isinstance(dtype.elementType, NullType):
            elements = expr.cast("array<struct<s:string>>")
        else:
            elements = F.transform(expr, lambda e: encode_value(e, dtype.elementType, name))
        return F.when(expr.isNotNull(), F.struct(elements.alias("l")))
    if isinstance(dtype, NullType):
        return expr
    tag = "n" if name in NUMBER_MEMBERS else "s"
    return F.when(expr.isNotNull(), F.struct(expr.cast("string").alias(tag)))


def encode_attributes(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add the tags to plain columns; the inverse of :func:`decode_attributes`."""
    return df.select(
        *[
            encode_value(F.col(f.name), f.dataType, f.name).alias(f.name)
            if columns is None or f.name in columns
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def null_pattern_id(optional: list[tuple[str, int]]) -> Column:
    """Bit mask of absent optional columns: bit ``b`` is set when that column is null.

    ``optional`` lists (column, bit) pairs; bits must be below 31 to fit the integer result.
    """
    if any(b < 0 or b > 30 for _, b in optional):
        raise ValueError("null pattern bits must be between 0 and 30")
    terms = [F.shiftleft(F.col(c).isNull().cast("int"), b) for c, b in optional]
    total = F.lit(0)
    for t in terms:
        total = total + t
    return total.cast("int")
