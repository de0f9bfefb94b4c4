"""Tests for materializing intermediate results and recovering from lost shuffle output, as after executor loss."""

import pytest

from cartlake.llm import queries
from cartlake.llm.frames import store


@pytest.mark.parametrize(
    "job", [queries.source_mix, queries.shard_manifest, queries.repeated_passages]
)
def test_randomized_jobs_are_deterministic_after_shuffle_output_loss(
    spark, sample_dir, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = job(spark, sample_dir)
    first_shuffle_id = spark._jsc.sc().newShuffleId() + 1
    rows = result_df.collect()
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffle_ids = list(
        filter(
            tracker.containsShuffle,
            range(first_shuffle_id, spark._jsc.sc().newShuffleId()),
        )
    )
    for shuffle_id in shuffle_ids:
        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
    assert shuffle_ids and sorted(result_df.collect()) == sorted(rows)


def test_store_preserves_session_config(spark, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "1m"})
    original_conf = spark.conf.getAll
    store(spark.range(1))
    assert spark.conf.getAll == original_conf
