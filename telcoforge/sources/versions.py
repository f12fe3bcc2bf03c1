"""Warehouse tables in immutable versions: readers see the old state or the new one, never a mixture.

A version is a small file that names the folders of every part of every table. Writers put new
folders beside the old ones and publish them with one new version file, whose appearance under its
final name is the only switch. So several tables change together, parts without changes are
shared with the version before, and a stopped writer leaves nothing but unused folders.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Columns that say which table and part a written row belongs to.
TABLE, PART = "_table", "_part"


class VersionedTables:
    """Tables under ``root`` as of the newest version; ``refresh`` looks for a newer one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.refresh()

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [s.getPath().getName() for s in self._files.listStatus(path)] if self._files.exists(path) else []

    def refresh(self) -> None:
        numbers = [int(n[:-5]) for n in self._names(f"{self.root}/versions") if n.endswith(".json")]
        self.number = max(numbers, default=0)
        #: For each table its schema, and the folders of each part.
        self.tables: dict[str, dict] = {}
        if self.number:
            text = self.spark.read.text(f"{self.root}/versions/{self.number:09d}.json", wholetext=True).first()[0]
            self.tables = json.loads(text)

    def parts(self, table: str) -> set[str]:
        return set(self.tables.get(table, {}).get("parts", {}))

    def read(self, table: str, parts: set[str] | None = None) -> DataFrame | None:
        """The table, or some of its parts; None if no version has had it."""
        found = self.tables.get(table)
        if found is None:
            return None
        schema = StructType.fromJson(found["schema"])
        folders = [f"{self.root}/{f}" for part, held in found["parts"].items() if parts is None or part in parts for f in held]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def change(self) -> "Change":
        return Change(self)

    def unused_folders(self, kept_versions: int = 2) -> list[str]:
        """Folders that none of the newest versions names, for the operator to delete when no writer is at work."""
        used = set()
        for number in range(max(1, self.number - kept_versions + 1), self.number + 1):
            text = self.spark.read.text(f"{self.root}/versions/{number:09d}.json", wholetext=True).first()[0]
            used |= {f for table in json.loads(text).values() for held in table["parts"].values() for f in held}
        there = {f"data/{run}/{t}/{p}" for run in self._names(f"{self.root}/data") for t in self._names(f"{self.root}/data/{run}")
                 if t.startswith(TABLE) for p in self._names(f"{self.root}/data/{run}/{t}")}
        return sorted(f"{self.root}/{f}" for f in there - used)


class Change:
    """New parts of tables that become visible together with ``publish``."""

    def __init__(self, tables: VersionedTables):
        self.base = tables
        self.tables = {name: {"schema": t["schema"], "parts": dict(t["parts"])} for name, t in tables.tables.items()}

    def read(self, table: str, parts: set[str] | None = None) -> DataFrame | None:
        """The table with this change's parts."""
        view = object.__new__(VersionedTables)
        view.__dict__ = {**self.base.__dict__, "tables": self.tables}
        return view.read(table, parts)

    def drop_parts(self, table: str, parts: set[str]) -> None:
        held = self.tables.get(table, {}).get("parts", {})
        for part in parts:
            held.pop(part, None)

    def write(self, rows: DataFrame, tables: list[str], append: bool = False, rebalance: bool = True) -> set[str]:
        """Write rows, whose columns TABLE and PART say where among ``tables`` they belong, and return the parts written.

        They replace those parts in all of ``tables``, or with ``append`` join what the
        parts hold. Tables that get no rows exist all the same. Without ``rebalance`` each task
        writes its own rows: for rows of one part, or dealt by parts already.
        """
        run = f"data/{uuid.uuid4().hex}"
        # Rebalanced, a large part is written by many tasks and a small one by one.
        (rows.hint("rebalance", TABLE, PART) if rebalance else rows).write.partitionBy(TABLE, PART).parquet(f"{self.base.root}/{run}")
        schema = StructType([f for f in rows.schema.fields if f.name not in (TABLE, PART)]).jsonValue()
        folders = {t: {unquote(n.partition("=")[2]): f"{run}/{TABLE}={t}/{n}" for n in self.base._names(f"{self.base.root}/{run}/{TABLE}={t}")} for t in tables}
        written = {part for new in folders.values() for part in new}
        for table, new in folders.items():
            held = self.tables.get(table, {"parts": {}})["parts"]
            if not append:
                held = {part: there for part, there in held.items() if part not in written}
            self.tables[table] = {"schema": schema, "parts": held | {part: [*held.get(part, []), folder] for part, folder in new.items()}}
        return written

    def write_table(self, table: str, rows: DataFrame) -> None:
        """Replace a table by rows without parts."""
        self.tables[table] = {"schema": rows.schema.jsonValue(), "parts": {}}
        self.write(rows.withColumns({TABLE: F.lit(table), PART: F.lit("all")}), [table], rebalance=False)

    def adopt(self, table: str, folder: str, schema: StructType) -> None:
        """Take a folder below the root, already written and never changed again, as the whole table."""
        self.tables[table] = {"schema": schema.jsonValue(), "parts": {"all": [folder]}}

    def publish(self) -> None:
        """Make the change the newest version. Fails if another writer has published since this change began."""
        base, files = self.base, self.base._files
        name = f"{base.root}/versions/{base.number + 1:09d}"
        if files.exists(base._path(f"{name}.json")):
            raise RuntimeError(f"another writer has published version {base.number + 1} of {base.root}")
        draft = base._path(f"{name}.{uuid.uuid4().hex}.draft")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(self.tables).encode()))
        out.close()
        if not files.rename(draft, base._path(f"{name}.json")):
            raise RuntimeError(f"another writer has published version {base.number + 1} of {base.root}")
        base.refresh()
