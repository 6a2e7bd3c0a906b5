"""Executor memory helpers that leave headroom for Python workers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import java_method, lit

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size unless it is already configured, and return ``df`` unchanged.

    Several copies of each batch are held off-heap, and the process retains buffers of the default size. The setting
    is not restored because the DataFrame is evaluated lazily.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def release_idle_heap(spark: SparkSession) -> None:
    """Request JVM garbage collection, with one short task per core, so executors release unused heap to the OS.

    Heap allocated for a large shuffle otherwise stays resident, even if Python workers need that memory next.
    """
    num_cores = spark.sparkContext.defaultParallelism
    gc_call = java_method(lit("java.lang.System"), lit("gc"))
    spark.range(num_cores, numPartitions=num_cores).select(gc_call).write.format(
        "noop"
    ).mode("append").save()
