"""The warehouse: typed, keyed star tables that accumulate across loads.

Tables are catalog tables over Parquet. A merged table is cut into parts, such as order months,
each in a folder of its own. A merge writes new folders for the parts that hold changed rows and
then repoints the catalog table with one ``ALTER TABLE ... SET LOCATION``, whose path lists the
folders that count: the new ones and, untouched, all others. Files are never changed in place, so
a merge that stops leaves its table whole, readers keep a consistent state, and an earlier state
is read or restored by its location. Repeating a load changes no row and writes no file.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martkit.contracts import STAR, STAR_BY_NAME, TableContract
from martkit.operators.merge import MergeKeyError, align_to, mark_possible, timestamp_literal
from martkit.operators.star import STAR_TABLES, Star
from martkit.sources.staging import typed_select

# Merge order: dimensions before facts.
LOAD_ORDER = STAR_TABLES

# How each table is cut. Late orders mostly belong to recent months, and first-load times never
# change, so that most loads touch few parts.
PARTS = {
    "dim_customers": "date_format(loaded_at, 'yyyyMM')",
    "dim_products": "date_format(loaded_at, 'yyyyMM')",
    "dim_date": "year",
    "fact_orders": "date_key div 100",
}
STATES = "martkit.states"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

# From so many rows on, a merge of keys that are few beside the table's leaves its other rows in place.
LARGE_TABLE = 1_000_000
FEW = 4


@dataclass
class Warehouse:
    """A namespace of star tables. ``prefix`` is prepended to every table name."""

    spark: SparkSession
    database: str
    root: str
    prefix: str = ""
    written: set[str] = field(default_factory=set)  # folders that this object has made

    def name(self, table: str) -> str:
        return f"{self.prefix}{table}"

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{self.name(table)}`"

    def create_namespace(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_namespace'")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{self.name(table)}")

    def create_tables(self, contracts: Sequence[TableContract] = STAR) -> None:
        """Declare the typed star tables if absent; existing tables keep their rows."""
        self.create_namespace()
        for c in contracts:
            if not self.exists(c.name):
                location = f"{self.root}/{self.name(c.name)}/{self._version()}"
                self.spark.sql(f"{c.ddl(self.qualified(c.name))} LOCATION '{location}'")

    def declared_columns(self, contracts: Sequence[TableContract] = STAR) -> DataFrame:
        """(table_name, position, column_name, data_type) as the catalog declares them."""
        rows = []
        for c in contracts:
            described = self.spark.sql(f"DESCRIBE TABLE {self.qualified(c.name)}").collect()
            position = 0
            for r in described:
                if not r["col_name"] or r["col_name"].startswith("#"):
                    break
                position += 1
                rows.append((self.name(c.name), position, r["col_name"], r["data_type"]))
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string"
        )

    def adopt(self, table: str, path: str) -> None:
        """Register existing Parquet data (an earlier load) as a warehouse table."""
        self.create_namespace()
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} USING parquet LOCATION '{path}'")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    def _version(self) -> str:
        return f"v{datetime.now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"

    def commit(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as the table's new version and repoint the table to it."""
        location = f"{self.root}/{self.name(table)}/{self._version()}"
        df.write.parquet(location)
        self.written.add(location)
        if self.exists(table):
            self.repoint(table, location)
        else:
            self.create_namespace()
            self.spark.sql(f"CREATE TABLE {self.qualified(table)} USING parquet LOCATION '{location}'")
        return location

    def owns(self, table: str) -> bool:
        """True when the table's files live under this warehouse's root (written by it)."""
        location = self.location(table)
        return location.replace("file:", "").startswith(self.root.replace("file:", ""))

    def folders(self, table: str, location: str | None = None) -> dict[str, str] | None:
        """The folder of each part at a location, by default the current one; None for a table
        that is not cut into parts."""
        base, cut, names = (location or self.location(table)).rpartition("/{")
        if not cut:
            return None
        return {n.removeprefix("part=").rpartition(".")[0]: f"{base}/{n}" for n in names.removesuffix("}").split(",")}

    def repoint(self, table: str, location: str) -> None:
        """Make the table hold what lies at ``location``."""
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")

    def states(self) -> dict[str, dict[str, str]]:
        """Where each table lay after each recorded load, oldest first; ``start`` is the state
        before the first of them."""
        return json.loads(self.get_property("fact_orders", STATES) or "{}")

    def record(self, load_ts: datetime | str, before: dict[str, str], **properties: str) -> None:
        """Note the state that a whole load has left, along with further properties."""
        states = self.states() or {"start": before}
        states.pop(str(load_ts), None)
        states[str(load_ts)] = {t: self.location(t) for t in LOAD_ORDER}
        self.set_properties("fact_orders", {STATES: json.dumps(states), **properties})

    def read_state(self, load_ts: datetime | str, table: str) -> DataFrame:
        """A table as it was after a recorded load."""
        return self.spark.read.schema(self.read(table).schema).parquet(self.states()[str(load_ts)][table])

    def undo(self, load_ts: datetime | str) -> bool:
        """Bring all tables back to what they held before a recorded load and forget it, along with
        those after it. Its record goes last, so that a stopped undo can be run again; without
        a record nothing changes."""
        states = self.states()
        names = list(states)
        if str(load_ts) not in names[1:]:
            return False
        at = names.index(str(load_ts))
        for table, location in states[names[at - 1]].items():
            self.repoint(table, location)
        self.set_properties("fact_orders", {STATES: json.dumps({n: states[n] for n in names[:at]})})
        return True

    def clean_up(self, keep: int = 3) -> int:
        """Forget all but the latest ``keep`` loads, and delete the folders that only older states
        need. Returns how many. Only folders written through this object are deleted, never
        adopted data or what an earlier run has left."""
        states = self.states()
        kept = dict(list(states.items())[-keep:])
        if len(states) > len(kept):
            self.set_properties("fact_orders", {STATES: json.dumps(kept)})
        needed = set()
        for table in LOAD_ORDER:
            for location in {self.location(table), *(state[table] for state in kept.values())}:
                needed |= {_plain(f) for f in (self.folders(table, location) or {"": location}).values()}
        old = [f for f in self.written if _plain(f) not in needed]
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        for folder in old:
            path = hadoop.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.written.discard(folder)
        return len(old)

    def set_properties(self, table: str, properties: dict[str, str]) -> None:
        pairs = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES ({pairs})")

    def set_property(self, table: str, key: str, value: str) -> None:
        self.set_properties(table, {key: value})

    def get_property(self, table: str, key: str) -> str | None:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        return next((r["value"] for r in rows if r["key"] == key), None)


def _plain(location: str) -> str:
    return location.removeprefix("file:").replace("//", "/")


@dataclass
class StagedMerge:
    """A merge whose files are written but not yet part of the table."""

    warehouse: Warehouse
    table: str
    inserted: int
    updated: int
    location: str | None  # None if the table stays as it is

    def commit(self) -> tuple[int, int]:
        if self.location:
            self.warehouse.repoint(self.table, self.location)
        return self.inserted, self.updated


def stage_merge(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    key: str,
    attributes: Sequence[str],
    part: str,
    load_ts: datetime | str | None = None,
    audit_column: str | None = None,
) -> StagedMerge:
    """Write what merging ``source`` changes, without touching the table.

    Keys in both take ``attributes`` from the source (even NULL) and keep the target's other
    columns; keys only in the source are inserted, with ``load_ts`` in ``audit_column``; keys only
    in the target stay. Source keys must be unique and not NULL.

    The source is first matched with the target, which tells new and changed rows and the parts
    they leave or enter; ``part`` is an SQL expression over a row. Only those parts are then
    read in full and written anew. A table not cut yet is cut by its first change.

    Only changed rows and those they may replace are shuffled, where they are few: the others of a
    large table are passed over when matching, and copied straight from file to file."""
    target, folders = warehouse.read(table), warehouse.folders(table)
    types = {f.name: f.dataType for f in target.schema.fields}
    name_of = F.coalesce(F.expr(part).cast("string"), F.lit("none"))
    old = target.select(
        key, *[F.col(c).alias(f"_old_{c}") for c in target.columns if c != key], name_of.alias("_old_part"), F.lit(True).alias("_found")
    )
    given = align_to(source, target, [key, *[c for c in target.columns if c != key and c in source.columns]])
    size = target.count()
    large = size >= LARGE_TABLE
    if large and (n := given.count()) * FEW < size:
        old = mark_possible(old, given, key, n).where("_possible").drop("_possible")
    joined, found = given.join(old, key, "left"), F.col("_found").isNotNull()
    columns = []
    for c in target.columns:
        new = F.col(c) if c in given.columns else F.lit(None)
        if c == audit_column:
            new = timestamp_literal(load_ts).cast(types[c])
        columns.append(F.col(key) if c == key else new.alias(c) if c in attributes else F.when(found, F.col(f"_old_{c}")).otherwise(new).alias(c))
    changed = ~found
    for c in attributes:
        changed |= ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    rows = joined.select(*columns, "_old_part", found.alias("_found"), changed.alias("_changed")).withColumn("_part", name_of).persist()
    try:
        groups = rows.groupBy("_part", "_old_part", "_found", "_changed").count().collect()
        inserted, updated = (sum(r["count"] for r in groups if r["_found"] == known) for known in (False, True))
        touched = {p for r in groups if r["_changed"] for p in (r["_part"], r["_old_part"]) if p is not None}
        if not touched:
            return StagedMerge(warehouse, table, inserted, updated, None)
        before = target
        if folders is not None:
            paths = [folders[p] for p in sorted(touched & folders.keys())]
            before = warehouse.spark.read.schema(target.schema).parquet(*paths) if paths else None
        version, seen = uuid.uuid4().hex[:8], Observation(f"merge_{uuid.uuid4().hex[:8]}")
        part_folder = F.concat(name_of, F.lit(f".{version}")).alias("part")
        moved, copied = rows.where("_changed").select(*target.columns), None
        if before is not None:
            # A row gives way to the source's row of its key if the two differ.
            replacing = rows.where("_changed AND _found").select(F.col(key).alias("_key"), *[F.col(c).alias(f"_new_{c}") for c in attributes])
            n = sum(r["count"] for r in groups if r["_changed"] and r["_found"])
            if large and n * FEW < size:
                before = mark_possible(before, replacing.select(F.col("_key").alias(key)), key, n) if n else before.withColumn("_possible", F.lit(False))
                copied, before = before.where("NOT _possible").select(*target.columns), before.where("_possible")
            if n:
                differs = reduce(or_, [~F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in attributes])
                before = before.join(replacing, (F.col(key) == F.col("_key")) & differs, "left_anti")
            moved = before.select(*target.columns).unionByName(moved)
        merged = moved.select("*", part_folder).hint("rebalance", "part")
        if copied is not None:
            merged = merged.unionByName(copied.select("*", part_folder))
        base = f"{warehouse.root}/{warehouse.name(table)}"
        merged.observe(seen, F.collect_set("part").alias("parts")).write.mode("append").partitionBy("part").parquet(base)
        names = {n.rpartition(".")[0]: f"part={n}" for n in seen.get["parts"]}
        warehouse.written.update(f"{base}/{n}" for n in names.values())
        kept = {p: f.rpartition("/")[2] for p, f in (folders or {}).items() if p not in touched}
        listed = ",".join(sorted((kept | names).values()))
        return StagedMerge(warehouse, table, inserted, updated, f"{base}/{{{listed}}}" if listed else f"{base}/{warehouse._version()}")
    finally:
        rows.unpersist()


@contextmanager
def writing_parts(spark: SparkSession) -> Iterator[None]:
    """Let tasks write several parts side by side, so that rows need not be sorted by part first."""
    before = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, "64")
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before) if before else spark.conf.unset(OPEN_FILES)


def stage_star_merge(warehouse: Warehouse, table: str, source: DataFrame, load_ts: datetime | str) -> StagedMerge:
    """Stage the merge of one star table. Dates are only inserted: existing ones never change."""
    contract = STAR_BY_NAME[table]
    attributes = [] if table == "dim_date" else contract.attributes
    staged = stage_merge(warehouse, table, source, contract.key, attributes, PARTS[table], load_ts, contract.audit_column)
    staged.updated = 0 if table == "dim_date" else staged.updated
    return staged


def merge_into(warehouse: Warehouse, table: str, source: DataFrame, load_ts: datetime | str) -> tuple[int, int]:
    """Merge one star table into its warehouse table and commit it. Returns (inserted, updated)."""
    with writing_parts(warehouse.spark):
        return stage_star_merge(warehouse, table, source, load_ts).commit()


def validate_sources(star: dict[str, DataFrame]) -> DataFrame:
    """One job over the four sources: NULL keys, repeated keys, and text values longer than
    the warehouse limits. (table, problem, n) rows; every n must be 0. Each table is grouped
    once by its key, and the length checks ride along in the same aggregate."""
    parts = []
    for name in LOAD_ORDER:
        contract = STAR_BY_NAME[name]
        df, key = star[name], contract.key
        limited = [(c.name, c.max_chars) for c in contract.columns if c.max_chars and c.name in df.columns]
        per_key = df.groupBy(key).agg(
            F.count("*").alias("_n"), *[F.count_if(F.char_length(c) > n).alias(f"_len{i}") for i, (c, n) in enumerate(limited)]
        )
        totals = per_key.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("_null"),
            F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n") - 1)), F.lit(0)).alias("_rep"),
            *[F.coalesce(F.sum(f"_len{i}"), F.lit(0)).alias(f"_len{i}") for i in range(len(limited))],
        )
        checks = [("null key", "_null"), ("repeated key", "_rep")]
        checks += [(f"{c} longer than {n}", f"_len{i}") for i, (c, n) in enumerate(limited)]
        stack = ", ".join(f"'{label}', CAST(`{c}` AS BIGINT)" for label, c in checks)
        parts.append(totals.selectExpr(f"'{name}' AS table", f"stack({len(checks)}, {stack}) AS (problem, n)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def stage_star(star: dict[str, DataFrame], warehouse: Warehouse) -> dict[str, DataFrame]:
    """Star tables by field name, cast to the types of the warehouse tables they merge into."""
    out = {}
    for name in LOAD_ORDER:
        contract = STAR_BY_NAME[name]
        if warehouse.exists(name):
            types = {f.name: f.dataType.simpleString() for f in warehouse.read(name).schema.fields}
        else:
            types = {}
        out[name] = typed_select(star[name], contract, {k: v for k, v in types.items() if k in contract.data_columns})
    return out


def load_star(
    warehouse: Warehouse,
    star: Star | dict[str, DataFrame],
    load_ts: datetime | str,
    tables: Sequence[str] = LOAD_ORDER,
    progress: dict[str, str] | None = None,
) -> list[tuple[str, int, int]]:
    """Merge the star into the warehouse, dimensions first, and return (table_name, inserted,
    updated) per table in load order. Sources with a NULL or repeated key, or text longer than
    a warehouse limit, fail the load before any table changes. ``tables`` lets a caller run
    only a prefix of the load order (a stopped load). The state after a whole load is recorded,
    along with the properties in ``progress``. The orders of a ``Star`` are cleaned once for its
    dates and facts."""
    whole = isinstance(star, Star)
    staged = stage_star(star.tables() if whole else star, warehouse)
    held = [star] if whole else list(staged.values())
    before = {name: warehouse.location(name) for name in LOAD_ORDER}
    for tables_held in held:
        tables_held.persist()
    try:
        # Checks and merges run side by side; nothing counts until all have gone well.
        with writing_parts(warehouse.spark), ThreadPoolExecutor(1 + len(tables)) as pool:
            checks = pool.submit(lambda: [r for r in validate_sources(staged).collect() if r["n"]])
            merges = [pool.submit(stage_star_merge, warehouse, name, staged[name], load_ts) for name in tables]
        if problems := checks.result():
            detail = "; ".join(f"{r['table']}: {r['n']} rows with {r['problem']}" for r in problems)
            raise MergeKeyError(f"load refused before any change: {detail}")
        merged = [m.result() for m in merges]
        results = [(warehouse.name(m.table), *m.commit()) for m in merged]
        if set(tables) == set(LOAD_ORDER):
            warehouse.record(load_ts, before, **(progress or {}))
        return results
    finally:
        for tables_held in held:
            tables_held.unpersist()


def load_report(spark: SparkSession, results: list[tuple[str, int, int]]) -> DataFrame:
    return spark.createDataFrame(results, "table_name string, inserted bigint, updated bigint")
