"""Tests for physical plan properties that affect job scalability."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tarmac import AIRPORTS, session
from tarmac.operators import merge
from tarmac.operators.skew import repartition_small_input
from tarmac.plans import audits, publishing
from tarmac.sinks.parquet_table import ParquetTable
from tests.support.builders import make_airports_df, make_message, messages

# The JVM doesn't JIT-compile methods with more bytecode than this.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(autouse=True)
def whole_plan_texts(configure):
    configure("spark.sql.maxMetadataStringLength", "10000")
    configure("spark.sql.debug.maxToStringFields", "1000")


def get_explain_output(df, mode="simple"):
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize(
    "plan",
    [
        audits.reject_rates_by_source,
        audits.payload_field_drift,
    ],
)
def test_json_is_parsed_once_in_jvm(spark, sample_dir, plan):
    plan_text = get_explain_output(plan(spark, sample_dir), "formatted")
    assert plan_text.count("from_json(") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan_text)


def test_csv_is_split_into_records_once_in_jvm(spark, sample_dir):
    plan_text = get_explain_output(publishing.read_csv_files(spark, sample_dir))
    assert plan_text.count("FEFF") == 1
    assert not re.search("Python|Arrow", plan_text)


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        metric = node.metrics().get("shuffleRecordsWritten")
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return sum_shuffle_records(plan.executedPlan())


def test_small_upsert_does_not_shuffle_large_table(spark, tmp_path, configure):
    def make_batch(size):
        keys_df = spark.range(size).selectExpr("id AS airport_id", "0 AS msg_partition")
        with_offsets_df = keys_df.selectExpr(
            "*", f"xxhash64(airport_id, {size}) AS msg_offset"
        )
        return with_offsets_df.unionByName(
            make_airports_df(spark, []), allowMissingColumns=True
        ).coalesce(1)

    configure("spark.sql.autoBroadcastJoinThreshold", "50k")
    table = ParquetTable(spark, str(tmp_path), AIRPORTS.schema, AIRPORTS.key)
    table.replace(make_batch(200_000))
    corrections_df = session.materialize_as_parquet(
        make_batch(10).select(*AIRPORTS.columns)
    )
    assert (
        count_shuffled_rows(
            merge.upsert(table.read_with_order(), corrections_df, table.key)
        )
        < 100
    )
    for size in (10, 11):
        table.upsert_newer(make_batch(size))
        assert count_shuffled_rows(table.read()) < 100
    assert count_shuffled_rows(table.read().repartition(2)) >= 200_000


def test_repartitions_only_input_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    large_df = messages(spark, [make_message(0)] * 100 * parallelism)
    assert repartition_small_input(large_df) is large_df
    small_df = spark.range(100 * parallelism, numPartitions=1)
    assert (
        repartition_small_input(small_df).rdd.glom().map(len).collect()
        == [100] * parallelism
    )


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_SETTING)
    assert session.new_folder_path(spark, "any").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_materialize_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.tarmac.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError):
        session.materialize(spark.range(1))
