"""Tables written in the middle of a job, in the folder that all executors share.

A staged table cuts the lineage: what follows reads files instead of computing
the input again, also after executors were lost.

A job that runs for long can own what is staged for it and delete it when its results are written:

    tables = Tables()
    with tables:
        result = some_job(docs)
    result.write.parquet(path)
    tables.release()

What is staged outside of any owner lasts until the process ends.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Tables:
    """The staged tables of one owner: those made while ``with`` this object."""

    def __init__(self):
        self._made: list[tuple[SparkSession, str]] = []
        self._before: list = []

    def __enter__(self) -> Tables:
        self._before.append(_owner.set(self))
        return self

    def __exit__(self, *_) -> None:
        _owner.reset(self._before.pop())

    def new(self, spark: SparkSession) -> str:
        """A path for a table that belongs to this owner."""
        self._made.append((spark, f"{shared_folder(spark)}/staged-{uuid.uuid4().hex}"))
        return self._made[-1][1]

    def release(self) -> None:
        """Delete this owner's tables, and no others."""
        while self._made:
            spark, path = self._made.pop()
            jvm = spark.sparkContext._jvm
            if jvm is None:
                continue
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


_process = Tables()
_owner: ContextVar[Tables] = ContextVar("owner", default=_process)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; where it has none (a local run), a new temporary one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.  Spark deletes its shuffle files at once, as nothing reads them again."""
    spark = df.sparkSession
    path = _owner.get().new(spark)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


@atexit.register
def _release_at_exit() -> None:
    try:
        _process.release()
    except Exception:  # the JVM may be gone by now; its host then clears the folder
        pass
