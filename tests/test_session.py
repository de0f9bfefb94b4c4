"""Tests for the shared working directory and concurrent job execution."""

from types import SimpleNamespace

import pytest

from cartlake.session import SHARED_FOLDER_SETTING, run_concurrently, new_work_folder


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_work_folders_are_unique_and_under_shared_folder():
    session = make_stub_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    first = new_work_folder(session, "lake")
    second = new_work_folder(session, "lake")
    assert first.startswith("hdfs:///shared/cartlake-lake-") and first != second


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_shared_folder(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_work_folder(make_stub_session(master, {}), "lake")


def test_local_session_reuses_one_temporary_folder():
    session = make_stub_session("local[2]", {})
    assert (
        len({new_work_folder(session, "lake").rpartition("/")[0] for _ in range(2)})
        == 1
    )
    assert session.sparkContext.getCheckpointDir() is None


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    spark.sparkContext.setLocalProperty("test.owner", "caller")
    results = run_concurrently(
        spark,
        spark.range(3).count,
        lambda: spark.sparkContext.getLocalProperty("test.owner"),
    )
    assert results == [3, "caller"]


def test_job_error_is_raised_after_other_jobs_complete(spark):
    completed_results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: completed_results.append(spark.range(3).count()),
        )
    assert completed_results == [3]
