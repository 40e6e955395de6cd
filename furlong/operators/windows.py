"""Order-dependent steps within one race."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(df: DataFrame, present: Mapping[str, Column | str], by: Sequence[str],
                  order: Sequence[str], default: str = "") -> DataFrame:
    """Fills a value a row lacks with the nearest earlier row's value in its group.

    ``present`` maps each column to a boolean saying whether the row carries
    its own value (which is kept, even when it is ''). Rows before the first
    carrier get ``default``. Groups are races, so a window partition holds at
    most one race's runners.
    """
    w = (Window.partitionBy(*by).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cols = []
    for c in df.columns:
        if c in present:
            flag = F.col(present[c]) if isinstance(present[c], str) else present[c]
            own = F.when(flag, F.col(c))
            cols.append(F.coalesce(F.last(own, ignorenulls=True).over(w),
                                   F.lit(default)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
