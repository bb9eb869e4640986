"""Session settings and output locations shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "trailhead.output.dir"

# The JVM compiles no method longer than 8,000 bytes of bytecode, so a whole-stage method above
# that runs interpreted. Geodesic distances make such stages; above this limit Spark runs the
# stage's operators one by one, each with compiled expression code.
HUGE_METHOD_CONF = "spark.sql.codegen.hugeMethodLimit"
HUGE_METHOD_BYTES = "8000"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and keep generated methods small enough to be compiled.

    Every day, hour and year in this library is a UTC one. The generated-method limit
    is set only where the session has not set it already.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(HUGE_METHOD_CONF, None) is None:
        spark.conf.set(HUGE_METHOD_CONF, HUGE_METHOD_BYTES)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs write into.

    ``trailhead.output.dir`` wins; otherwise the cluster's checkpoint folder
    (``spark.checkpoint.dir``) is used, so outputs always land on storage every
    executor can reach.
    """
    base = spark.conf.get(OUTPUT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = sc_dir.get() if sc_dir.isDefined() else None
    if not base:
        raise RuntimeError(
            f"set {OUTPUT_CONF} or spark.checkpoint.dir to a shared folder for job outputs"
        )
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, never reused by another run."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a fresh shared folder and read it back, so that later steps don't repeat its work."""
    out = job_dir(df.sparkSession, name)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)
