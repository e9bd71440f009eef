"""Session helpers: where durable intermediate state goes."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Whether Spark deletes the shuffle files of a query once it has ended, not when the driver next frees memory.
CLEAN_UP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Marker Spark's output committer writes once every file of a job is in place.
DONE = "_SUCCESS"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder the session uses for checkpoints.

    The folder comes from the session (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``).  Only a local-mode session without one gets a fresh
    temporary folder; on a cluster an unset directory is an error, because
    checkpoints must live on storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder shared by all executors "
                "(HDFS, object store or a shared mount)"
            )
        configured = tempfile.mkdtemp(prefix="linkrank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for this run's files."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def _write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it from there; its shuffle files go at once."""
    spark = df.sparkSession
    before = spark.conf.get(CLEAN_UP_CONF, "false")
    spark.conf.set(CLEAN_UP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back from there.

    Unlike ``checkpoint()`` this computes the rows once, keeps them in
    columns and lets later readers take only what they need.
    """
    return _write_once(df, scratch_path(df.sparkSession, name))


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Like :func:`stored`, for tables that are needed within a ``with`` block only.

    Their folder, which is new and used by nothing else, is deleted at the
    end.  Whatever outlives the block must be stored or computed by then.
    """
    folder = scratch_path(spark, "short-lived")

    def held(df: DataFrame, name: str) -> DataFrame:
        return _write_once(df, f"{folder}/{name}-{uuid.uuid4().hex[:12]}")

    try:
        yield held
    finally:
        fs, made = hadoop_fs(spark, folder)
        fs.delete(made, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem object and Path for ``path`` (driver-side metadata calls only)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def complete_folders(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """``{number: path}`` of subfolders ``<prefix><number>-<token>`` holding ``_SUCCESS``."""
    fs, root = hadoop_fs(spark, folder)
    if not fs.exists(root):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(prefix):
            continue
        number = name[len(prefix):].split("-", 1)[0]
        if number.isdigit() and fs.exists(status.getPath().suffix("/" + DONE)):
            found.setdefault(int(number), status.getPath().toString())
    return found


def publish(spark: SparkSession, written: str, path: str) -> None:
    """Give the complete folder ``written`` its final name ``path``.

    So ``path`` never holds half a result.  A folder there without data and
    without the marker of a finished write is filled; any other is refused.
    """
    fs, source = hadoop_fs(spark, written)
    target = hadoop_fs(spark, path)[1]
    if is_free(spark, path):
        if not fs.exists(target):
            moves = [(source, target)]
        else:
            files = sorted((s.getPath() for s in fs.listStatus(source)), key=lambda p: p.getName() == DONE)
            moves = [(file, target.suffix(f"/{file.getName()}")) for file in files]
        if all(fs.rename(*move) for move in moves):
            return
    raise FileExistsError(f"{path} can't take the result, which is in {written}")


def is_free(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is missing, or a folder with neither data nor the marker of a finished write."""
    fs, target = hadoop_fs(spark, path)
    if not fs.exists(target):
        return True
    names = [s.getPath().getName() for s in fs.listStatus(target)]
    return fs.getFileStatus(target).isDirectory() and DONE not in names and all(n[0] in "_." for n in names)


def new_folder(folder: str, prefix: str, number: int) -> str:
    return f"{folder.rstrip('/')}/{prefix}{number:09d}-{uuid.uuid4().hex[:12]}"
