"""Reshaping nested tables for spreadsheets and back.

``nested_to_wide`` turns each top-level column into text columns:

* a scalar column ``key`` stays ``key``;
* a list of numbers or text becomes ``*key``, its elements joined with ``;``;
* lists of records, maps and structs stay one column ``key`` of JSON text.

The columns follow from the schema alone, so every run has the same ones.
``wide_to_long`` melts such a table back to one row per non-null cell and parses each
header into its kind, key and index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header forms: name, name[i], *name, *name[i].
HEADER_PATTERN = r"^(\*?)([A-Za-z0-9_]+)(\[([0-9]+)\])?$"


def _quoted(name: str) -> str:
    """``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _text_sql(expr: str, dtype: T.DataType) -> str:
    """SQL for the text of ``expr``: JSON for nested values, a plain cast otherwise."""
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return f"to_json({expr})"
    return f"cast({expr} as string)"


def nested_to_wide(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Flatten ``df`` to text columns (see the module notes); ``id_column`` stays first as ``row_id``."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    out = [f"cast({_quoted(id_column)} as string) as row_id"]
    for f in df.schema.fields:
        name = _quoted(f.name)
        if isinstance(f.dataType, T.ArrayType) and not isinstance(f.dataType.elementType, nested):
            out.append(f"array_join({name}, ';') as {_quoted('*' + f.name)}")
        elif f.name != id_column:
            out.append(f"{_text_sql(name, f.dataType)} as {name}")
    return df.selectExpr(*out)


def wide_to_long(wide: DataFrame, id_column: str = "row_id") -> DataFrame:
    """One row per row and non-null cell: row_id, header, kind, key, idx and value.

    Each row's cells become one JSON object (nulls left out) read back as a map from
    header to text, so the melt is three expressions however wide the table is.
    """
    cells = [f for f in wide.schema.fields if f.name != id_column]
    if not cells:
        return wide.sparkSession.createDataFrame([], "row_id string, header string, kind string, key string, idx int, value string")
    if any(not isinstance(f.dataType, T.StringType) for f in wide.schema.fields):
        wide = wide.selectExpr(*[f"cast({_quoted(f.name)} as string) as {_quoted(f.name)}" for f in wide.schema.fields])
    as_map = F.from_json(F.to_json(F.struct(F.col("*")), {"ignoreNullFields": "true"}), "map<string,string>")
    melted = wide.select(
        F.col(_quoted(id_column)).cast("string").alias("row_id"),
        F.explode(F.map_filter(as_map, lambda k, v: k != F.lit(id_column))).alias("header", "value"),
    ).filter(F.col("value").isNotNull())
    ok = F.col("header").rlike(HEADER_PATTERN)
    star = F.regexp_extract("header", HEADER_PATTERN, 1) == "*"
    indexed = F.regexp_extract("header", HEADER_PATTERN, 3) != ""
    kind = (F.when(~ok, F.lit(None).cast("string"))
            .when(star & indexed, "compound_simple_list").when(star, "simple_list")
            .when(indexed, "compound_list").otherwise("key"))
    return melted.select(
        "row_id", "header", kind.alias("kind"),
        F.when(ok, F.regexp_extract("header", HEADER_PATTERN, 2)).alias("key"),
        F.when(ok & indexed, F.regexp_extract("header", HEADER_PATTERN, 4).try_cast("int")).alias("idx"),
        "value",
    )
