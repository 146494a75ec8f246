"""A folder of named layer tables with all-or-nothing publishing.

Each run writes its tables as Parquet into folders of its own
(``<root>/tables/<name>/run=<run_id>``). Nothing is visible until the run
commits: one small append to ``<root>/manifest`` lists every table of the
run. Readers take, per name, the path of the newest committed run, so a run
that fails part-way leaves the previous tables current and whole. Old runs'
folders are left in place for the operator's retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("n_rows", T.LongType(), True),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def new_run_id() -> str:
    """A run id that sorts by start time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class LayerStore:
    """Named tables under ``root`` with committed, versioned runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/manifest"

    def table_dir(self, name: str, run_id: str) -> str:
        return f"{self.root}/tables/{name}/run={run_id}"

    def write_all(self, tables: dict[str, DataFrame], run_id: str) -> dict[str, tuple[str, int]]:
        """Write independent tables of a run as concurrent Spark jobs."""
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {name: pool.submit(self.write, name, df, run_id) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def write(self, name: str, df: DataFrame, run_id: str) -> tuple[str, int]:
        """Write one table of a run; return its path and row count.

        The row count is observed during the write itself, not by a
        second pass over the data.
        """
        path = self.table_dir(name, run_id)
        obs = Observation(f"rows_{name}_{run_id}".replace("-", "_"))
        df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
        return path, int(obs.get["n"])

    def commit(self, run_id: str, written: Iterable[tuple[str, str, int]]) -> None:
        """Publish a run's tables in one append to the manifest."""
        rows = [(run_id, name, path, n) for name, path, n in written]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)

    def current(self) -> DataFrame:
        """The newest committed entry of every table name."""
        return (self.manifest().groupBy("table_name")
                .agg(F.max(F.struct("run_id", "path", "n_rows")).alias("_c"))
                .select("table_name", "_c.run_id", "_c.path", "_c.n_rows"))

    def current_paths(self) -> dict[str, str]:
        # One row per table name: a bounded, tiny result.
        return {r["table_name"]: r["path"] for r in self.current().collect()}

    def read(self, name: str) -> DataFrame:
        paths = self.current_paths()
        if name not in paths:
            raise KeyError(f"no committed table named {name!r} under {self.root}")
        return self.spark.read.parquet(paths[name])

    def register_views(self, names: Iterable[str] | None = None) -> None:
        """Expose the current tables as temporary views under their names."""
        paths = self.current_paths()
        for name in (names or paths):
            self.spark.read.parquet(paths[name]).createOrReplaceTempView(name)
