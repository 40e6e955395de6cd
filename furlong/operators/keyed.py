"""Keyed loads: first row per key, last row per key and insert-if-absent.

The stored tables keep a key unique the way a primary key would: loads into
``meetings``, ``races`` and ``race_details`` keep the stored row and, within a
batch, the first row per key; loads into ``horse_results`` replace the whole
stored row with the batch's last row for that key.

"First" and "last" always come from explicit ordering columns (``load_seq``
and an ordinal), never from file or partition order, so results do not depend
on how the batch is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  pick) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    if not payload:
        return df.select(*keys).distinct()
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)])
    picked = (
        df.groupBy(*keys)
        .agg(pick(F.struct(*payload), ordering).alias("_row"))
        .select(*keys, "_row.*")
    )
    return picked.select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[str | Column]) -> DataFrame:
    """The row with the least ``order`` per key.

    Written as an aggregate (``min_by``) so Spark combines rows map-side
    before the shuffle: a key holding a third of the batch still sends at
    most one row per input partition across the network.
    """
    return _pick_per_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str],
                 order: Sequence[str | Column]) -> DataFrame:
    """The row with the greatest ``order`` per key (map-side combined, as above)."""
    return _pick_per_key(df, keys, order, F.max_by)


def new_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
             order: Sequence[str | Column]) -> DataFrame:
    """Rows of ``batch`` to append so that stored rows win and, within the batch,
    the first row per key wins. Rows with a NULL key are never added.

    Only the stored table's keys are matched with the batch; Spark picks the join
    by the sizes it measures.
    """
    keys = list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    first = first_per_key(batch.where(not_null), keys, order)
    batch_keys = first.select(*keys)
    already = stored.select(*keys).join(batch_keys, keys, "left_semi")
    return first.join(already, keys, "left_anti")
