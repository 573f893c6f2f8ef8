"""Where jobs write intermediate and output tables.

Jobs that cut lineage or persist results write under the shared folder the
cluster names in ``spark.checkpoint.dir``; a machine-local folder would not be
visible to every executor and would not survive an executor loss.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the session.

    Raises ``RuntimeError`` when the session names none, rather than guessing
    a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable with the configured shared folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/labelscore/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    A reliable checkpoint writes its files in a second pass over the plan;
    persisting first lets that pass read the rows just computed instead of
    computing them again.  The cache is released once the files exist."""
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later jobs read the files, so no step is computed twice and a lost
    executor costs no more than its own tasks."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make ``labelscore`` importable in Python workers on every executor.

    Jobs that run Python on executors (scoring, workbook decoding) call this.
    The package is zipped in memory and written once per application into
    the shared checkpoint folder through Hadoop's file system API, so it
    works for any scheme the cluster uses, then added with ``addPyFile``."""
    import io
    import os
    import zipfile

    import labelscore

    sc = spark.sparkContext
    if getattr(sc, "_labelscore_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(labelscore.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = scratch_path(spark, "pyfiles") + "/labelscore.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(str(fs.makeQualified(path).toString()))
    sc._labelscore_shipped = True


def spread(df: DataFrame) -> DataFrame:
    """Repartition a batch input that arrives in fewer partitions than the
    cluster's default parallelism (a single large row group, say), so heavy
    per-row work is not left to one task.  Large inputs pass unchanged."""
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def by_key(df: DataFrame) -> DataFrame:
    """``df`` marked to meet the other side of a join by key, in a shuffle.

    For tables that grow with the data.  Spark guesses a table's size from its
    compressed files, where repeated values take next to no room, and could
    send one to every task that the driver has no memory for."""
    return df.hint("merge")


def evaluate_once(df: DataFrame, name: str, expr) -> DataFrame:
    """Add column ``name`` = ``expr`` computed exactly once per row.

    Catalyst may copy a projected expression into each consumer, for
    instance when it pushes a filter below the projection.  For an
    expensive expression such as a JSON parse, producing it from a
    one-element generator turns it into a plain attribute downstream."""
    from pyspark.sql import functions as F

    return df.select("*", F.explode(F.array(expr)).alias(name))
