"""Versioned Parquet store for the derived relations.

Every write of a table goes to a fresh version folder
``{root}/{name}/v={token}``; tokens sort in write order. The Hadoop output
committer creates ``_SUCCESS`` only after all files of a version are in place,
so a reader that takes the newest version carrying ``_SUCCESS`` never sees a
half-written table, and a write stopped part-way is simply never read. A rerun
writes a new version instead of appending, so nothing is duplicated.

Parts can be appended to a table between versions. Readers see the newest
complete version and every part written after it.

Superseded versions are left in place for readers that already hold them; they
are removed by whatever retention job owns the storage root.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"
_VERSION_PREFIX = "v="
_PART_PREFIX = "part="
# Card numbers, times and amounts, most of what is stored, shrink far more than with Spark's default.
_COMPRESSION = "zstd"


def _token(leaf: str) -> str:
    """The part of a folder's name that tells when it was written."""
    return leaf.rpartition(".")[2].rpartition("=")[2]


def new_token() -> str:
    """Version token that sorts after every token made before it."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named, atomically replaced Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers -------------------------------------------------
    def _fs_and_path(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs, jpath

    def _complete_dirs(self, name: str, prefix: str) -> list[str]:
        fs, jpath = self._fs_and_path(f"{self.root}/{name}")
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith(prefix):
                if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), _SUCCESS)):
                    found.append(leaf)
        return sorted(found, key=lambda leaf: (_token(leaf), leaf))

    # A folder's token tells when it was written; run ids only recognise finished work.
    def _versions(self, name: str) -> list[str]:
        return self._complete_dirs(name, _VERSION_PREFIX)

    # -- public API ----------------------------------------------------------
    def path_of(self, name: str) -> str | None:
        """Folder of the newest complete version of ``name``, or None."""
        versions = self._versions(name)
        return f"{self.root}/{name}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.path_of(name) is not None

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Iterable[str] | None = None,
        run_id: str | None = None,
    ) -> str:
        """Replace table ``name`` whole with the rows of ``df``; returns the version folder.

        With ``run_id`` the version is tagged by that run, so that a rerun can
        tell which tables the run already finished; see :meth:`written_in_run`.
        Whatever the run ids, the version written last is the current one.
        """
        tag = f"{run_id}.{new_token()}" if run_id else new_token()
        path = f"{self.root}/{name}/{_VERSION_PREFIX}{tag}"
        writer = df.write.mode("errorifexists").option("compression", _COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def path_in_run(self, name: str, run_id: str) -> str | None:
        """Folder of the complete version of ``name`` that run ``run_id`` wrote, or None."""
        found = self._complete_dirs(name, f"{_VERSION_PREFIX}{run_id}.")
        return f"{self.root}/{name}/{found[-1]}" if found else None

    def written_in_run(self, name: str, run_id: str) -> bool:
        """Whether a complete version of ``name`` was written by run ``run_id``."""
        return self.path_in_run(name, run_id) is not None

    def latest_run_id(self, name: str) -> str | None:
        """Run id that tagged the newest complete version of ``name``, or None."""
        for leaf in reversed(self._versions(name)):
            tag = leaf[len(_VERSION_PREFIX):]
            if "." in tag:
                return tag.rsplit(".", 1)[0]
        return None

    def part_ids(self, name: str) -> list[str]:
        """Ids of the complete parts of the append-only table ``name``, sorted."""
        return sorted({leaf[len(_PART_PREFIX):].rsplit(".", 1)[0] for leaf in self._complete_dirs(name, _PART_PREFIX)})

    def has_part(self, name: str, part_id: str) -> bool:
        """Whether part ``part_id`` of table ``name`` is complete."""
        return bool(self._complete_dirs(name, f"{_PART_PREFIX}{part_id}."))

    def append_part(self, df: DataFrame, name: str, part_id: str) -> bool:
        """Add the rows of ``df`` to the append-only table ``name`` as part ``part_id``.

        Writing a part that is already complete does nothing and returns False,
        so a replayed batch is never added twice. A part left incomplete by a
        stopped write is ignored by readers and written again.
        """
        if self.has_part(name, part_id):
            return False
        writer = df.write.mode("errorifexists").option("compression", _COMPRESSION)
        writer.parquet(f"{self.root}/{name}/{_PART_PREFIX}{part_id}.{new_token()}")
        return True

    def read_parts(self, name: str, schema=None, only: Iterable[str] | None = None) -> DataFrame:
        """Complete parts of an append-only table (all, or those in ``only``), one attempt per part."""
        wanted = set(only) if only is not None else None
        chosen: dict[str, str] = {}
        for leaf in self._complete_dirs(name, _PART_PREFIX):
            part_id = leaf[len(_PART_PREFIX):].rsplit(".", 1)[0]
            if wanted is None or part_id in wanted:
                chosen.setdefault(part_id, leaf)
        paths = [f"{self.root}/{name}/{leaf}" for leaf in sorted(chosen.values())]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no complete part under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def parts_since(self, log: str, name: str) -> list[str]:
        """Folders of the parts of ``log`` written after the newest version of table ``name``, oldest first."""
        versions = self._versions(name)
        since = _token(versions[-1]) if versions else ""
        first: dict[str, str] = {}
        for leaf in self._complete_dirs(log, _PART_PREFIX):
            first.setdefault(leaf.rpartition(".")[0], leaf)
        return [f"{self.root}/{log}/{leaf}" for leaf in first.values() if _token(leaf) > since]

    def read(self, name: str) -> DataFrame:
        """The newest complete version of table ``name`` with the parts appended to it since."""
        path = self.path_of(name)
        paths = [*([path] if path else []), *self.parts_since(name, name)]
        if not paths:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        return self.spark.read.parquet(*paths)

    def register_views(self, names: Iterable[str]) -> None:
        """Expose tables to SQL by name, replacing earlier definitions."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)
