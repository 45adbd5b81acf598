"""Where landed data, manifests and the stored panel live.

All paths go through the Hadoop file system API of the running session, so the
same code works on a local disk, HDFS or an object store. A workspace is a
folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``); nothing is written to a machine-local folder.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Bump when the stored layout or typing rules change, so old stores are not reused.
STORE_FORMAT = "v4"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none if it doesn't exist."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the given inputs' names, sizes and modification times."""
    h = hashlib.sha1(STORE_FORMAT.encode())
    for path in paths:
        p, fs = _hadoop_path(spark, path)
        h.update(path.encode())
        if fs.exists(p):
            st = fs.getFileStatus(p)
            summary = fs.getContentSummary(p)
            h.update(f"{summary.getLength()}:{st.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for stored data"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """Paths of one study's stored data.

    ``root`` holds what is derived from one state of the inputs. ``landed`` holds
    typed partitions and panel years, each named after the files it came from, and
    outlives changes of the inputs; it is ``root`` itself unless given.
    """

    root: str
    landed: str | None = None

    @classmethod
    def for_sources(cls, spark: SparkSession, source_paths: list[str], catalog_path: str) -> Workspace:
        """Landed partitions depend on the catalog's brands, all else on every input."""
        base = f"{shared_root(spark)}/effectpanel"
        return cls(
            f"{base}/{fingerprint(spark, [*source_paths, catalog_path])}",
            f"{base}/landed-{fingerprint(spark, [catalog_path])}",
        )

    @property
    def facts(self) -> str:
        return f"{self.landed or self.root}/facts"

    @property
    def facts_manifest(self) -> str:
        return f"{self.landed or self.root}/facts_manifest"

    @property
    def facts_years(self) -> str:
        return f"{self.root}/facts_years"

    @property
    def events(self) -> str:
        return f"{self.landed or self.root}/events"

    @property
    def events_manifest(self) -> str:
        return f"{self.landed or self.root}/events_manifest"

    @property
    def events_years(self) -> str:
        return f"{self.root}/events_years"

    @property
    def panel(self) -> str:
        return f"{self.landed or self.root}/panel"

    def scratch(self, name: str) -> str:
        return f"{self.root}/work/{name}"
