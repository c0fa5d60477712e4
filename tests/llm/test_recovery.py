"""Tests that plan results are unaffected by partitioning, ANSI mode and executor loss."""

import pytest
from pyspark.sql import DataFrameWriter

from tarmac.llm.__main__ import PLANS
from tests.support.failures import simulate_executor_loss


@pytest.mark.parametrize("plan", PLANS)
def test_recovers_from_executor_loss_before_each_write(
    spark, plan, sample_dir, configure, monkeypatch
):
    def run_plan():
        df = PLANS[plan](spark, sample_dir)
        simulate_executor_loss(spark)
        return sorted(df.collect())

    def write_after_executor_loss(writer, path, original_write=DataFrameWriter.parquet):
        simulate_executor_loss(spark)
        original_write(writer, path)

    baseline = run_plan()
    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    configure("spark.sql.shuffle.partitions", "5")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.ansi.enabled", "false")
    assert run_plan() == baseline
