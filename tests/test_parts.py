import pytest
from pyspark.errors import PySparkException

from tarmac.sinks.parts import ConcurrentWriteError, PartFolder
from tests.support.compare import rows
from tests.support.failures import inject_task_failure


@pytest.fixture
def folder(spark, tmp_path):
    return PartFolder(spark, tmp_path / "parts")


def test_reads_all_parts_as_log_and_latest_part_as_snapshot(spark, folder):
    folder.append(spark.range(2))
    folder.append(spark.range(5, 6))
    reopened = PartFolder(spark, folder.path)
    assert rows(reopened.read()) == [(0,), (1,), (5,)]
    assert rows(reopened.read_newest()) == [(5,)]


def test_existing_part_is_not_overwritten(spark, folder):
    assert folder.write_once(spark.range(1), 7) == folder.write_once(spark.range(9), 7)
    with pytest.raises(ConcurrentWriteError):
        folder.write(spark.range(9), 7)
    assert rows(folder.read()) == [(0,)]


def test_failed_write_is_not_committed_and_can_be_retried(spark, folder):
    with pytest.raises(PySparkException):
        folder.write_once(inject_task_failure(spark.range(100), "id = 99"), 0)
    with pytest.raises(FileNotFoundError):
        folder.read()
    folder.write_once(spark.range(1), 0)
    assert rows(folder.read()) == [(0,)]


def test_writer_discards_only_its_own_parts(spark, folder):
    PartFolder(spark, folder.path).append(spark.range(1))
    for _ in range(3):
        folder.append(spark.range(1))
    folder.discard_written(keep=5)
    assert [part.number for part in folder.parts()] == [0, 1, 2, 3]
    folder.discard_written(keep=1)
    assert [part.number for part in folder.parts()] == [0, 3]
