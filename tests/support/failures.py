"""Fault injection helpers."""

from pyspark.sql.functions import expr, isnull, raise_error, when


def inject_task_failure(df, condition):
    """Pass rows through unchanged, but fail any task that processes a row matching `condition`."""
    return df.filter(isnull(when(expr(condition), raise_error("failing on purpose"))))


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks to simulate losing every executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
