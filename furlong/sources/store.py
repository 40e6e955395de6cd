"""The stored raw tables: the given tables, plus a folder of changes for each.

A load only ever adds files with its own rows to ``<root>/<table>``; the given
tables are read where they lie and never copied. Reading a table merges both:

* ``horse_results`` keeps the last change per key, and the given rows that no
  change covers;
* the other tables keep every given row, and for each new key the row of the
  source that stored one first.

Each change names its ``source``. A source that finds its earlier rows to be
void withdraws them, and what other loads stored under those keys shows again.
For that, a load also records its first row of a key that another source holds.
Changes are numbered by a counter, so one load at a time writes to a table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong import schemas
from furlong.operators.keyed import first_per_key, last_per_key, new_rows

KEYS = {
    "meetings": ["meeting_id"],
    "races": ["race_id"],
    "race_details": ["race_id"],
    "horse_results": ["race_id", "running_number"],
    "rejects": ["reject_id"],
}

#: What a change holds besides the row itself.
CHANGE_FIELDS = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("held_since", T.LongType()),  # the change with which the source first stored the key
    T.StructField("source", T.StringType()),
    T.StructField("withdrawn", T.BooleanType()),
])


class TableStore:
    """Raw tables whose changes are kept under one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str, given: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.given = dict(given or {})
        self.schemas = {**schemas.RAW_TABLES, "rejects": schemas.REJECTS}
        self.keys = dict(KEYS)
        self.replaced = {"horse_results"}

    def add_table(self, table: str, given: DataFrame, keys: list[str]) -> None:
        """Adds a table whose changes replace the ``given`` rows with the same keys."""
        self.given[table], self.schemas[table], self.keys[table] = given, given.schema, keys
        self.replaced.add(table)

    # ------------------------------------------------------------ changes

    def changes_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def changes_schema(self, table: str) -> T.StructType:
        return T.StructType(self.schemas[table].fields + CHANGE_FIELDS.fields)

    def create(self, table: str) -> None:
        """Makes the table's folder of changes if there is none yet."""
        empty = self.spark.createDataFrame([], self.changes_schema(table))
        empty.write.mode("ignore").parquet(self.changes_path(table))

    def create_raw_tables(self) -> None:
        """Declares the four raw tables and the rejects table; those that exist are left alone."""
        for table in KEYS:
            self.create(table)

    def changes(self, table: str) -> DataFrame:
        """All changes ever written, withdrawn ones too."""
        self.create(table)
        return self.spark.read.schema(self.changes_schema(table)).parquet(self.changes_path(table))

    def valid_changes(self, table: str) -> DataFrame:
        """The last change of each source per key, without those withdrawn."""
        latest = last_per_key(self.changes(table), [*self.keys[table], "source"], ["change_seq"])
        return latest.where(~F.col("withdrawn"))

    def write_changes(self, table: str, changes: DataFrame) -> None:
        """Adds finished changes, which carry their own number and source."""
        changes.select(*self.changes_schema(table).fieldNames()).write.mode("append").parquet(
            self.changes_path(table))

    def _stamped(self, table: str, rows: DataFrame, source: str) -> DataFrame:
        last = self.changes(table).agg(F.max("change_seq")).first()[0] or 0
        number = F.lit(last + 1).cast("long")
        since = F.coalesce("held_since", number) if "held_since" in rows.columns else number
        return rows.select(*self.schemas[table].fieldNames(), number.alias("change_seq"), since.alias("held_since"),
                           F.lit(source).alias("source"), F.lit(False).alias("withdrawn"))

    # ------------------------------------------------------------ tables

    def read(self, table: str) -> DataFrame:
        """The table as it stands after all loads."""
        keys, columns = self.keys[table], self.schemas[table].fieldNames()
        if table in self.replaced:
            changed = last_per_key(self.valid_changes(table), keys, ["change_seq"])
        else:
            changed = first_per_key(self.valid_changes(table), keys, ["held_since", "source"])
        changed = changed.select(*columns)
        if table not in self.given:
            return changed
        given = self.given[table].select(*columns)
        if table in self.replaced:
            given = given.join(changed.select(*keys), keys, "left_anti").select(*columns)
        return given.unionByName(changed)

    def insert_if_absent(self, table: str, batch: DataFrame, order: list[str], source: str = "load") -> None:
        """Adds the batch's first row per key for keys that the table does not hold.

        Under a key that only another source holds, the row is recorded too, and shows
        if that source withdraws its own.
        """
        keys = self.keys[table]
        columns = dict.fromkeys([*self.schemas[table].fieldNames(), *order])
        held = self.valid_changes(table).where(F.col("source") == source).select(*keys)
        if table in self.given:
            held = held.unionByName(self.given[table].select(*keys))
        rows = new_rows(held, batch.select(*columns), keys, order)
        self.write_changes(table, self._stamped(table, rows, source))

    def upsert(self, table: str, rows: DataFrame, source: str = "load") -> None:
        """Replaces the stored rows that have the keys of ``rows`` (one row per key)."""
        self.write_changes(table, self._stamped(table, rows, source))

    def restate(self, table: str, races: DataFrame, rows: DataFrame, source: str) -> None:
        """Makes ``rows`` all that ``source`` says about ``races`` (column race_id).

        Its earlier rows of these races are replaced, or withdrawn if ``rows`` lacks
        their key. Where the first row wins, keys of the given table are left alone, and
        a restated row keeps its place among the sources.
        """
        keys = self.keys[table]
        own = self.valid_changes(table).where(F.col("source") == source).join(races, "race_id", "left_semi")
        if table not in self.replaced:
            if table in self.given:
                rows = rows.join(self.given[table].select(*keys), keys, "left_anti")
            rows = rows.join(own.select(*keys, "held_since"), keys, "left")
        now = self._stamped(table, rows, source)
        gone = own.join(rows.select(*keys), keys, "left_anti")
        gone = self._stamped(table, gone, source).withColumn("withdrawn", F.lit(True))
        self.write_changes(table, now.unionByName(gone))
