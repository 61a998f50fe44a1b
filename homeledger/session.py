"""Session helpers: a tuned builder for local runs and lookup of shared storage locations."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "homeledger",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    ``master`` is left to the launcher (``spark-submit`` on a cluster, local mode for a plain
    Python process) unless given.  Adaptive execution coalesces small shuffle partitions and
    splits skewed ones at run time, so ``shuffle_partitions`` is an upper bound on the fan-out of
    each exchange; on a cluster set it to about the input size over 200 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Streaming checkpoints, bronze tables written by the ingest jobs and lineage cuts all live
    below it, so every executor and the next application see the same files.  It is the
    configured folder itself: ``getCheckpointDir`` names a sub-folder that Spark makes anew for
    each application.  When the session names no checkpoint folder, one below the table
    warehouse is used, which is shared storage as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/_checkpoints"
    return root.rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (any Hadoop-supported store)."""
    jpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none when it does not exist."""
    jpath, fs = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def is_file(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def metadata_path(uri: str) -> str:
    """A file's URI as Spark writes it in ``_metadata.file_path``."""
    return re.sub("^file:/+", "file:/", uri)


def file_states(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and modification time of every data file at or below ``path``, by URI; none if absent.

    Listing is metadata only, as Spark's own file index does when it plans a scan.  Files and folders
    whose names start with "_" or "." hold no data.
    """
    jpath, fs = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return {}
    states, files = {}, fs.listFiles(jpath, True)
    root = len(metadata_path(fs.makeQualified(jpath).toUri().toString()))
    while files.hasNext():
        status = files.next()
        file = metadata_path(status.getPath().toUri().toString())
        if not re.search("/[_.]", file[root:]):
            states[file] = f"{status.getLen()}:{status.getModificationTime()}"
    return states


def input_state(spark: SparkSession, paths) -> str:
    """A digest of the files under ``paths``: names, sizes and modification times.

    It changes whenever a file is added, replaced or removed, so a result stamped with it can be
    reused exactly while its inputs stay the same.
    """
    digest = hashlib.sha1()
    for path in paths:
        states = file_states(spark, path)
        for file in sorted(states):
            digest.update(f"{file}:{states[file]}\n".encode("utf-8"))
        if not states:
            digest.update(f"{path}:absent\n".encode("utf-8"))
    return digest.hexdigest()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker) on any Hadoop-supported store."""
    jpath, fs = _hadoop_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    jpath, fs = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream))
        return reader.readLine()
    finally:
        stream.close()


# Session settings that select connectors.  Unset, the topic is the data folder's topic table
# (file transport) and the serving warehouse is the catalog database "serving".
KAFKA_SERVERS = "spark.homeledger.kafka.bootstrapServers"
KAFKA_TOPIC = "spark.homeledger.kafka.topic"
WAREHOUSE_JDBC_URL = "spark.homeledger.warehouse.jdbc.url"
WAREHOUSE_JDBC_USER = "spark.homeledger.warehouse.jdbc.user"
WAREHOUSE_JDBC_PASSWORD = "spark.homeledger.warehouse.jdbc.password"
WAREHOUSE_JDBC_SCHEMA = "spark.homeledger.warehouse.jdbc.schema"


def setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def warehouse_root(spark: SparkSession) -> str:
    """The session's table warehouse folder, where stored marts and served tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def input_tag(*paths: str) -> str:
    """A short stable tag for a set of input paths, used to keep per-input job state apart."""
    digest = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]


_ARCHIVE: list[str] = []
_SHIPPED_APPS: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors before a job runs Python UDFs.

    Equivalent to passing the package with ``--py-files``: it is zipped once per process on the
    driver and added once per application, so Spark's file server hands it to every executor,
    including ones started later, and further sessions of the same application reuse it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_APPS:
        return
    if not _ARCHIVE:
        import os
        import tempfile
        import zipfile

        package_dir = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="homeledger-pyfiles-"), "homeledger.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(package_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
        _ARCHIVE.append(archive)
    sc.addPyFile(_ARCHIVE[0])
    _SHIPPED_APPS.add(sc.applicationId)
