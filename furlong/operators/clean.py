"""Table-wide cleaning steps shared by the meeting, race and runner cleaners."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.functions.text import blank_to_null as _blank, unicode_trim


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def blank_to_null(df: DataFrame) -> DataFrame:
    """Exactly '' becomes NULL in every text column; white space is kept."""
    text = set(string_columns(df))
    return df.select(*[_blank(c).alias(c) if c in text else F.col(c) for c in df.columns])


def lowercase_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cols = set(cols)
    return df.select(*[F.lower(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strips leading and trailing white space, Unicode included."""
    cols = set(cols)
    return df.select(*[unicode_trim(c).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def replace_sentinels(df: DataFrame, rules: Mapping[str, tuple[str, object]]) -> DataFrame:
    """Whole-value, case-sensitive replacement: ``{column: (sentinel, value)}``."""
    def rule(c: str) -> Column:
        sentinel, value = rules[c]
        return F.when(F.col(c) == sentinel, F.lit(value).cast("string")).otherwise(F.col(c))
    return df.select(*[rule(c).alias(c) if c in rules else F.col(c) for c in df.columns])
