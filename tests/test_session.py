"""Tests for cleanup after materializing intermediate results."""

import time
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, isnull

from tarmac.session import SHUFFLE_CLEANUP_SETTING, materialize_as_parquet


def shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        path
        for root in disk_manager.localDirsString()
        for path in Path(root).glob("*/shuffle_*")
    }


def test_materialize_cleans_up_shuffle_files(spark):
    files_before = shuffle_files(spark)
    materialized_df = materialize_as_parquet(
        spark.range(1000).groupBy(col("id") % 7).count()
    )
    deadline = time.monotonic() + 5
    while shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not shuffle_files(spark) - files_before
    assert materialized_df.count() == 7


def test_failed_write_restores_shuffle_cleanup_setting(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with pytest.raises(SparkRuntimeException):
        materialize_as_parquet(
            spark.range(1).filter(isnull(assert_true(col("id") > 0)))
        )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_value
