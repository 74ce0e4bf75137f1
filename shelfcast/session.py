"""Session settings and the shared work folder.

Jobs write their outputs below a folder the cluster shares with every executor.
That folder is the one the session names in ``spark.checkpoint.dir``; a local
session without one gets a fresh temporary folder, a cluster session must name it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: adaptive execution re-plans joins from runtime sizes
# (broadcasting only sides measured below the threshold) and splits skewed
# shuffle partitions; UTC keeps dates independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
}


def build_session(master: str = "local[*]", app_name: str = "shelfcast", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above (for scripts and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``, also set as the checkpoint folder.

    A local session without the setting gets a fresh temporary folder; a cluster
    session without it is an error, because a machine-local folder is not shared.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = current
        elif spark.sparkContext.master.startswith("local"):
            base = tempfile.mkdtemp(prefix="shelfcast-")
            spark.conf.set("spark.checkpoint.dir", base)
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/shelfcast/{job}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, job: str) -> str:
    """Where a job's outputs lie below the shared folder unless its caller names a folder; each run replaces them."""
    return f"{shared_dir(spark)}/shelfcast/outputs/{job}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
