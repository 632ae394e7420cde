"""Running micro-batch jobs safely.

``foreachBatch`` is at-least-once: after a failure Spark replays the last
uncommitted batch with the same ``batch_id`` and the same rows.  Every batch
writer here therefore overwrites its own ``batch_id=N`` folder, and every
piece of carried state is stored as a new version named after the batch
that produced it, read from the previous version.  A replayed batch
recomputes the same files, so nothing is lost or counted twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

#: File sources skip files much older than the newest one unless told otherwise;
#: late deliveries keep their old modification times and must still be read.
ANY_AGE = "36500d"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one batch's rows to ``root/batch_id=N``, replacing a retried copy."""
    df.write.mode("overwrite").format(fmt).save(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All batch outputs under ``root`` as one table (with ``batch_id``)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


class StateTable:
    """Rows carried from batch to batch, stored as one version for each batch.

    A replayed batch reads the same version again.  Versions that this object
    wrote and that no replay can need any more are removed, so storage stays
    at the size of the state.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark, self.root, self.schema = spark, f"{root.rstrip('/')}/state", schema
        self._written: list[int] = []

    def _folder(self, version: int) -> tuple:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/v={version}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def before(self, batch_id: int) -> DataFrame:
        """The newest complete version written by a batch before ``batch_id``."""
        fs, path = self._folder(0)
        found = fs.listStatus(path.getParent()) if fs.exists(path.getParent()) else []
        versions = [int(status.getPath().getName()[2:]) for status in found if status.getPath().getName().startswith("v=")]
        for version in sorted((v for v in versions if v < batch_id), reverse=True):
            fs, path = self._folder(version)
            if fs.exists(path.suffix("/_SUCCESS")):
                return self.spark.read.schema(self.schema).parquet(path.toString())
        return self.spark.createDataFrame([], self.schema)

    def newest(self) -> DataFrame:
        return self.before(1 << 62)

    def save(self, df: DataFrame, batch_id: int) -> None:
        """Store the state after ``batch_id``; the version before it is kept for a replay."""
        df.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")
        for version in [v for v in self._written if v < batch_id - 1]:
            fs, path = self._folder(version)
            fs.delete(path, True)
            self._written.remove(version)
        if batch_id not in self._written:
            self._written.append(batch_id)


class KeyedState:
    """Rows carried from batch to batch in parts by ``key``; a batch reads and rewrites only parts it touches.

    Each batch stores the touched parts as a version of its own, so a replayed
    batch reads what it read before.  Of the parts that this object wrote,
    those that no replay can need any more are removed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, parts: int = 64):
        self.spark, self.root, self.schema, self.key, self.parts = spark, root.rstrip("/"), schema, key, parts
        self._written: dict[int, list[int]] = {}

    def _path(self, name: str) -> tuple:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _listed(self, name: str, prefix: str) -> list[int]:
        fs, path = self._path(name)
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return [int(n[len(prefix) :]) for n in names if n.startswith(prefix)]

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def _newest(self, batch_id: int) -> dict[int, int]:
        """Version of each part before a batch."""
        newest: dict[int, int] = {}
        for version in sorted(v for v in self._listed("", "v=") if v < batch_id):
            fs, done = self._path(f"v={version}/_SUCCESS")
            if fs.exists(done):
                newest |= dict.fromkeys(self._listed(f"v={version}", "part="), version)
        return newest

    def _read(self, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/v={v}/part={part}" for part, v in versions.items()])

    def before(self, batch_id: int, touched: DataFrame) -> DataFrame:
        """The parts that hold a key of ``touched``, as they were before a batch."""
        parts = {row[0] for row in touched.select(self._part()).distinct().collect()}
        return self._read({part: v for part, v in self._newest(batch_id).items() if part in parts})

    def newest(self) -> DataFrame:
        return self._read(self._newest(1 << 62))

    def save(self, df: DataFrame, batch_id: int) -> None:
        """Store the touched parts, each with all its rows."""
        parted = df.withColumn("part", self._part()).repartition("part")
        parted.write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/v={batch_id}")
        for part in self._listed(f"v={batch_id}", "part="):
            versions = self._written.setdefault(part, [])
            versions += [batch_id] if batch_id not in versions else []
            while len(versions) > 1 and versions[1] < batch_id:
                fs, path = self._path(f"v={versions.pop(0)}/part={part}")
                fs.delete(path, True)


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def with_retries(start: Callable[[], StreamingQuery], attempts: int = 3, backoff_s: float = 2.0) -> None:
    """Run a streaming query, restarting it after a failure a bounded number of times.

    The query resumes from its checkpoint each time.  After ``attempts``
    failures the last error is raised; data missed while disconnected is not
    replayed by sources that cannot replay (sockets, live feeds).
    """
    last: Exception | None = None
    for attempt in range(attempts):
        query = start()
        try:
            query.awaitTermination()
            err = query.exception()
            if err is None:
                return
            last = RuntimeError(str(err))
        except Exception as exc:  # the query died while connecting or running
            last = exc
        time.sleep(backoff_s * (attempt + 1))
    raise RuntimeError(f"stream failed after {attempts} attempts") from last
