"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardline.sources import paths

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if spark_context.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="wardline-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """Create a unique, empty subfolder of the shared folder. It is deleted when the application exits."""
    folder = paths.qualify(
        spark, paths.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")
    )
    file_system, hadoop_path = paths.get_hadoop_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Like `new_folder`, but delete the folder when the block exits, even on failure."""
    folder = new_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, hadoop_path = paths.get_hadoop_fs_and_path(spark, folder)
        file_system.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage. Cheaper than `materialize` when the result is read in full."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str, within: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, using the `within` folder or a new scratch folder.

    Unlike a checkpoint, the result has a known size and no partitioning. It is therefore broadcast in a
    join only if it is actually small. Otherwise Spark uses a plain shuffle join, whose skewed partitions
    adaptive query execution (AQE) can split. AQE cannot do that for a join fed directly by an aggregation.
    """
    spark = rows.sparkSession
    folder = paths.join(
        within or new_folder(spark, label), f"{label}-{uuid.uuid4().hex}"
    )
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_measure(
    rows: DataFrame, label: str, within: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return the named aggregate metrics, which are observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label, within), observation.get
