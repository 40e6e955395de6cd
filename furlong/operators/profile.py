"""Frequency and completeness profiles of whole tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField


def value_counts(df: DataFrame, cols: Sequence[str], name_col: str = "column",
                 value_col: str = "value", count_col: str = "n") -> DataFrame:
    """How often each non-NULL value occurs in each of ``cols``.

    The columns are unpivoted into (column, value) pairs and counted in one
    aggregation, which Spark combines map-side before the shuffle.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), name_col, value_col)
    return (long.where(F.col(value_col).isNotNull())
            .groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias(count_col)))


# Code points of the characters Java's Unicode \s matches (White_Space).
WHITE_SPACE_CODE_POINTS = [9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193,
                           8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233,
                           8239, 8287, 12288]


#: Columns counted in one aggregate; more would not fit into compiled code.
COLUMN_GROUP = 12


def _column_counts(field: StructField) -> str:
    """SQL for one column's name and counts, as a struct.

    White space alone is only looked for in values whose first character is white
    space, so ordinary values cost one code-point lookup.
    """
    column = "`" + field.name.replace("`", "``") + "`"
    empty = blank = "0L"
    if isinstance(field.dataType, StringType):
        starts_blank = f"ascii({column}) IN ({', '.join(map(str, WHITE_SPACE_CODE_POINTS))})"
        empty = f"count_if({column} = '')"
        blank = f"count_if(CASE WHEN {starts_blank} THEN {column} RLIKE r'^(?U)\\s+$' END)"
    name = field.name.replace("'", "\\'")
    return (f"struct('{name}' AS column_name, count(*) AS n_rows, count_if({column} IS NULL) AS n_null, "
            f"{empty} AS n_empty, {blank} AS n_blank)")


def missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, exact '' and non-empty all-white-space values.

    Some columns at a time are counted in one aggregate over a scan of just these
    columns; each task sends a single row. Only text can be '' or blank.
    """
    parts = []
    for table, df in tables.items():
        fields = df.schema.fields
        for first in range(0, len(fields), COLUMN_GROUP):
            counts = ", ".join(map(_column_counts, fields[first:first + COLUMN_GROUP]))
            parts.append(df.agg(F.expr(f"array({counts})").alias("counts"))
                         .select(F.lit(table).alias("table_name"), F.inline("counts")))
    return reduce(DataFrame.unionByName, parts)
