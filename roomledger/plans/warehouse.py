"""The warehouse: source folder in, materialised star schema out.

A :class:`Warehouse` builds each table on first use, writes it once under its
own root folder (inside the cluster's shared ``spark.checkpoint.dir``) and
hands out DataFrames that read the written table.  Writing matters twice:
surrogate keys are fixed once written (a re-run task cannot renumber rows),
and downstream plans start from a short lineage.

A table is one base folder plus the folders appended to it since; readers
get the union of them.  Appending therefore never rewrites what is
already written, and a fork can add rows to a table it shares with its
parent without copying it.

``save`` records which folders make up each table, as one small file under the
root; ``open`` finds the newest record, so a later session goes on where an
earlier one stopped.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import itertools
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.session import warehouse_root
from roomledger.sources.store import materialise, remove_folder, write_table
from roomledger.sources.tables import read_source

DEFAULT_AS_OF = dt.date(2025, 3, 1)

# name -> (builder, partition columns)
_BUILDERS: dict[str, tuple[Callable[["Warehouse"], DataFrame], list[str] | None]] = {}


def table_builder(name: str, partition_by: list[str] | None = None):
    """Register a function ``Warehouse -> DataFrame`` as the builder of table ``name``."""
    def register(fn):
        _BUILDERS[name] = (fn, partition_by)
        return fn
    return register


class Warehouse:
    """Lazily built, written-once warehouse tables over one source folder."""

    _shared: dict[tuple, "Warehouse"] = {}

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None,
                 as_of: dt.date = DEFAULT_AS_OF):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.as_of = as_of
        self._paths: dict[str, str] = {}
        self._appended: dict[str, tuple[str, ...]] = {}
        self._serial = itertools.count(1)
        self._run = uuid.uuid4().hex[:8]
        self._made: set[str] = set()  # folders written by this object; no others are ever removed
        self._staged: list[str] = []
        self.steps: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, root: str, source_dir: str = "", as_of: dt.date = DEFAULT_AS_OF) -> "Warehouse":
        """The warehouse saved under ``root``.  Without a finished ``save`` there it is an error.

        ``source_dir`` is needed only to build further tables.
        """
        wh = cls(spark, source_dir, root, as_of)
        try:
            saved = (spark.read.schema("number long, tables map<string, array<string>>, steps array<string>")
                     .json(f"{wh.root}/_catalog/*").orderBy(F.desc("number")).first())
        except AnalysisException:
            saved = None
        if saved is None:
            raise FileNotFoundError(f"no saved warehouse under {root}")
        wh._paths = {name: folders[0] for name, folders in saved["tables"].items()}
        wh._appended = {name: tuple(folders[1:]) for name, folders in saved["tables"].items() if folders[1:]}
        wh.steps = set(saved["steps"])
        wh._saved = saved["number"]
        return wh

    _saved = 0

    def save(self, *steps: str) -> None:
        """Record the current tables, and ``steps`` as done; readers that open the root from now on see them."""
        self.steps |= set(steps)
        self._saved += 1
        record = self.spark.createDataFrame([(self._saved, {n: list(f) for n, f in self.tables().items()}, sorted(self.steps))],
                                            "number long, tables map<string, array<string>>, steps array<string>")
        record.coalesce(1).write.json(f"{self.root}/_catalog/{self._saved:06d}-{self._run}")

    @classmethod
    def shared(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """One initial-load warehouse per session and source folder, reused by read-only questions.

        Maintenance runs must not use it: they build their own warehouse, so
        the shared tables never change under a reader.
        """
        key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
        if key not in cls._shared:
            cls._shared[key] = cls(spark, source_dir)
        return cls._shared[key]

    # -- inputs -----------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    # -- storage ----------------------------------------------------------
    def new_path(self, name: str) -> str:
        """A fresh folder for a new version of ``name`` (never one already written)."""
        return f"{self.root}/{name}/v{next(self._serial):04d}-{self._run}"

    def stage_path(self, name: str) -> str:
        self._staged.append(f"{self.root}/_stage/{name}-{next(self._serial):04d}-{self._run}")
        return self._staged[-1]

    @contextlib.contextmanager
    def staging(self):
        """Remove at the end what was staged inside; by then it must be in written tables."""
        earlier = len(self._staged)
        yield
        while len(self._staged) > earlier:
            remove_folder(self.spark, self._staged.pop())

    def has(self, name: str) -> bool:
        return name in self._paths

    def table(self, name: str) -> DataFrame:
        """The written table ``name``, building and writing it on first use."""
        if name not in self._paths:
            with self.staging():
                self._paths[name] = self.write_aside(name, _BUILDERS[name][0](self))
        base, *parts = self.folders(name)
        out = self.spark.read.parquet(base)
        for part in parts:
            out = out.unionByName(self.spark.read.parquet(part))
        return out

    def folders(self, name: str) -> list[str]:
        """The folders that make up table ``name``: its base, then every appended part."""
        return [self._paths[name], *self._appended.get(name, ())]

    def put(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return it read back."""
        path = self.new_path(name)
        out = materialise(df, path, partition_by)
        self._made.add(path)
        self._paths[name] = path
        self._appended.pop(name, None)
        return out

    def fork(self, label: str = "maintenance", root: str | None = None) -> "Warehouse":
        """A warehouse under its own root that starts from this one's written tables, or goes on from what is saved there.

        Reads share the parent's files; rows the fork appends go to folders
        under the fork's root, so the parent never changes.
        """
        if root:
            try:
                return Warehouse.open(self.spark, root, self.source_dir, self.as_of)
            except FileNotFoundError:
                pass
        child = Warehouse(self.spark, self.source_dir, root or warehouse_root(self.spark, label), self.as_of)
        child._paths = dict(self._paths)
        child._appended = dict(self._appended)
        return child

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to table ``name`` as one all-or-nothing write of a new part folder."""
        partition_by = _BUILDERS.get(name, (None, None))[1]
        path = self.new_path(name)
        write_table(df.select(*self.table(name).columns), path, partition_by)
        self._made.add(path)
        self._appended[name] = (*self._appended.get(name, ()), path)

    def write_aside(self, name: str, df: DataFrame) -> str:
        """Write a version of ``name`` that readers do not see yet, and return its folder."""
        path = self.new_path(name)
        write_table(df, path, _BUILDERS.get(name, (None, None))[1])
        self._made.add(path)
        return path

    def read_aside(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def replace(self, versions: dict[str, str]) -> list[str]:
        """Let folders written aside take the place of several tables at once, then remove the old ones.

        Only folders that this object wrote are removed: a parent's tables, or those of an earlier session that
        others may have open, stay on disk unlisted.  Returns the folders that stay.
        """
        old = [path for name in versions if self.has(name) for path in self.folders(name)]
        self._paths |= versions
        for name in versions:
            self._appended.pop(name, None)
        self.save()
        for path in self._made.intersection(old):
            remove_folder(self.spark, path)
            self._made.remove(path)
            old.remove(path)
        return old

    def tables(self) -> dict[str, list[str]]:
        """Every written table with its folders."""
        return {name: self.folders(name) for name in self._paths}


def build_all(wh: Warehouse, names: list[str] | None = None) -> dict[str, list[str]]:
    """Build every registered table (or ``names``) and return their paths."""
    for name in names or list(_BUILDERS):
        wh.table(name)
    return wh.tables()
