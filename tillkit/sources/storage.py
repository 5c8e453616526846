"""Stored tables: where jobs write, and how a stored table is replaced or upserted.

Jobs write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never a machine-local temporary folder. A local session without that setting (a
laptop or a test) gets a fresh temporary folder once, registered as its checkpoint
folder; a cluster session without it is refused.

A :class:`StoredTable` never changes a file. Each write goes to a folder of its own, and
only after Spark has committed its files is a row appended to the table's ``_commits``
log, naming the folders that make up the new version and the partitions of each that a
later write replaced. Readers take the newest committed version, so a job that stops
mid-write leaves the previous version whole, and its rerun starts from there. Old folders
are kept for the caller to expire.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach; "
                               "jobs store their tables and checkpoints there")
        key = id(sc)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="tillkit-")
        root = _LOCAL_ROOTS[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/tillkit-runs/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a plan reading it.

    Uses a reliable checkpoint, so the result survives the loss of any executor.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_once(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in a new shared folder and return a plan that reads it.

    For tables that later steps read more than once: they read only the columns they use,
    and Spark knows the table's size when it plans their joins.
    """
    path = new_run_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


MOST_WRITES = 32  # a version made of more folders is written anew as one


def _part(partition_col: str) -> Column:
    """A partition's value as text; the empty text is NULL, as in its folder's name."""
    return F.coalesce(F.col(partition_col).cast("string"), F.lit(""))


class StoredTable:
    """A versioned Parquet table at ``path``; see the module docstring."""

    _COMMIT_SCHEMA = ("version long, committed_at timestamp_ntz, schema string, partition_col string, "
                      "writes array<struct<folder: string, replaced: array<string>>>")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commit(self, version: int | None = None):
        """The commit of ``version``, by default the newest; None without any."""
        try:
            commits = self.spark.read.schema(self._COMMIT_SCHEMA).json(f"{self.path}/_commits")
        except AnalysisException:
            return None
        if version is not None:
            commits = commits.where(F.col("version") == version)
        return commits.orderBy(F.col("version").desc()).limit(1).first()

    def current_version(self) -> int | None:
        commit = self._commit()
        return None if commit is None else int(commit["version"])

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a committed version (the newest by default), with its recorded schema."""
        commit = self._commit(version)
        if commit is None:
            raise FileNotFoundError(f"no committed version at {self.path}")
        schema = StructType.fromJson(json.loads(commit["schema"]))
        rows = None
        for write in commit["writes"]:
            part = self.spark.read.schema(schema).parquet(f"{self.path}/{write['folder']}")
            if write["replaced"]:
                part = part.where(~_part(commit["partition_col"]).isin(write["replaced"]))
            rows = part if rows is None else rows.unionByName(part)
        return rows

    def _add(self, df: DataFrame, partition_col: str | None, kept: list[tuple[str, list[str]]]) -> int:
        """Write ``df`` to a new folder and commit it together with the ``kept`` ones."""
        current = self.current_version()
        version = 0 if current is None else current + 1
        folder = f"v{version}-{uuid.uuid4().hex[:10]}"
        fields = [f for f in df.schema.fields if f.name != partition_col]
        if partition_col:
            # One task per partition value where it fits; AQE splits larger ones.
            df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(f"{self.path}/{folder}")
            fields.append(df.schema[partition_col])  # Spark reads partition columns last
        else:
            df.write.parquet(f"{self.path}/{folder}")
        commit = self.spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), StructType(fields).json(),
              partition_col, [*kept, (folder, [])])], self._COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").json(f"{self.path}/_commits")
        return version

    def overwrite(self, df: DataFrame, partition_col: str | None = None) -> int:
        """Make ``df`` the table's next version; returns the version number."""
        return self._add(df, partition_col, [])

    def append(self, df: DataFrame, partition_col: str | None = None, onto: int | None = None) -> int:
        """Commit ``df`` beside the rows of version ``onto`` (by default the newest)."""
        commit = self._commit(onto)
        if commit is None:
            return self.overwrite(df, partition_col)
        if len(commit["writes"]) >= MOST_WRITES:
            return self.overwrite(self.read(onto).unionByName(df), partition_col)
        return self._add(df, partition_col, [(w["folder"], w["replaced"]) for w in commit["writes"]])

    def create_if_missing(self, empty: DataFrame) -> bool:
        """Commit ``empty`` as version 0 unless a version exists; True if created."""
        if self.exists():
            return False
        self.overwrite(empty)
        return True

    def upsert(self, batch: DataFrame, key: str, partition_col: str | None = None,
               also: DataFrame | None = None, stored: bool = False) -> int:
        """Replace stored rows whose ``key`` occurs in ``batch`` or ``also`` by the batch's rows.

        The batch is not deduplicated: every batch row is kept, as an upsert by
        delete-then-insert does. A missing table is created from the batch. With a
        ``partition_col``, only the partitions that the batch writes to or that hold a
        replaced row are written, and one commit switches to all of them; a partition
        that ends up empty is simply left out. ``stored`` tells that the batch already reads
        a written table, which is then not written again.
        """
        commit = self._commit()
        if commit is None:
            return self.overwrite(batch, partition_col)
        held_rows = self.read()
        rows = batch.select(*held_rows.columns)
        if not stored:
            rows = stored_once(rows)
        keys = rows.select(key) if also is None else rows.select(key).union(also.select(key))
        keys = keys.where(F.col(key).isNotNull()).distinct()
        if partition_col is None or len(commit["writes"]) >= MOST_WRITES:
            return self.overwrite(held_rows.join(keys, key, "left_anti").unionByName(rows), partition_col)
        part = _part(partition_col).alias("part")
        held = held_rows.select(key, partition_col).join(keys, key, "left_semi").select(part)
        # One value per touched partition (for facts: per calendar month).
        touched = [r["part"] for r in rows.select(part).union(held).distinct().collect()]
        merged = held_rows.where(part.isin(touched)).join(keys, key, "left_anti").unionByName(rows)
        return self._add(merged, partition_col, [(w["folder"], sorted({*w["replaced"], *touched}))
                                                 for w in commit["writes"]])
