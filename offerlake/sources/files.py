"""Utilities for plain Parquet directories on any file system available to the session.

PySpark has no API for listing files or getting their sizes, so the JVM calls for that are confined to this module.
"""

import json
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI. The catalog would resolve a relative path against its warehouse."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small directory without running a Spark job. ``target`` must not exist yet."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(fs, source_path, fs, target_path, False, fs.getConf())


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so that readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def write_metadata(spark: SparkSession, path: str, metadata: dict | list) -> None:
    """Write job metadata to a small JSON file without running a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict | list | None:
    """Read a file written by ``write_metadata``. Return None if it is missing or incomplete."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the input files of ``df`` after partition pruning, without reading any data.

    A source without size statistics is treated as very large.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only projects and filters one table, so that materializing it would just copy data."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.children().isEmpty()


def batched_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that make partition discovery use one task per core instead of one per directory."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores)}


def overwrite_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``name`` and read it back. The rest of ``output_dir`` is untouched."""
    path = f"{output_dir}/{name}"
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, "overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
