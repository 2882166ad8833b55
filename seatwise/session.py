"""Spark session helpers.

The library never starts a session on its own; callers pass one in. ``local_session`` is a
convenience for tests and command-line runs on one machine.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Settings every job in the library is written against: ANSI mode (the default), adaptive
#: execution with skew-join splitting, and UTC as the session time zone so that dates and
#: timestamps read the same on every executor.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app_name: str = "seatwise", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings and the web UI switched off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below this folder. On a cluster it must
    be set to shared storage; only when it is unset (a local run or a test) is a fresh local folder
    chosen and recorded in the session, so later calls agree.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="seatwise-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(current, "rdd"))
    return current


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas UDFs and ``*InPandas``).

    Zips the installed package once per application and adds it with ``addPyFile``, the same
    mechanism as ``--py-files``; a deployment that already ships the package loses nothing.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="seatwise-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "seatwise"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


_MATERIALIZED: dict[tuple, object] = {}


def input_state(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and modification times of the files in a folder of tables.

    It changes whenever a table is replaced or gets another file, at any depth and in any storage that Spark
    reads. Spark lists the files without opening them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    state = files.agg(F.count("*"), *[F.bit_xor(F.xxhash64("path", "length", "modificationTime", F.lit(seed)))
                                      for seed in (1, 2)]).first()
    return ":".join(map(str, state))


def materialize(df, name: str | None = None, scope: tuple = ()):
    """Write ``df`` as a Parquet table below the checkpoint folder and return a DataFrame that
    reads it back.

    This cuts the lineage (a lost executor recomputes from the written files, not from the raw
    input) and stops a table that several later steps read from being recomputed by each of
    them. Being Parquet, later scans of it prune columns and push filters down. With a ``name`` and
    a ``scope`` (for example the input folder and its state), the written table is reused by later
    jobs of the same application that ask for the same name and scope.
    """
    spark = df.sparkSession
    key = (spark.sparkContext.applicationId, name, *scope) if name else None
    if key is not None and key in _MATERIALIZED:
        return _MATERIALIZED[key]
    base = checkpoint_dir(spark).rstrip("/")
    path = f"{base}/tables/{name or 'table'}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    if key is not None:
        _MATERIALIZED[key] = out
    return out
