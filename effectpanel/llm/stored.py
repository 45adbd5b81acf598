"""Tables written between the steps of a job.

A written table cuts lineage, survives lost executors, is computed once however
often it is read, and gives the optimizer its real size. All tables of one
Python process lie in one folder of its own below the session's shared
checkpoint folder; the folder is deleted when the process ends.
"""

from __future__ import annotations

import atexit
import functools
import itertools
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from effectpanel.sources.store import shared_root

_RUN = f"corpus-run-{uuid.uuid4().hex}"
_numbers = itertools.count()
_folders: set[str] = set()
_made: list[str] = []
_of_stages: set[str] = set()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in this process's own folder that nothing uses yet."""
    folder = f"{shared_root(spark)}/{_RUN}"
    if folder not in _folders:
        _folders.add(folder)
        atexit.register(_delete, spark, folder)
    _made.append(f"{folder}/{next(_numbers):05d}-{name}")
    return _made[-1]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read from there."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tidy(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a pipeline stage, called with session and documents first, clean up after earlier ones.

    Before it starts, the tables that earlier stages have written on their way are
    deleted, except those that its documents are read from. An earlier stage's result
    must therefore be written by then, or be these documents.
    """

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, *more) -> DataFrame:
        if _of_stages:
            read = [unquote(file) for file in docs.inputFiles()]
            for path in sorted(_of_stages):
                if not any(f"{path}/".removeprefix("file:") in file for file in read):
                    _delete(spark, path)
                    _of_stages.discard(path)
        start = len(_made)
        result = stage(spark, docs, *more)
        _of_stages.update(_made[start:])
        return result

    return run


def _delete(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this process has made, unless the session has already ended."""
    context = spark.sparkContext
    if context._jsc is None or context._jsc.sc().isStopped():
        return
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
