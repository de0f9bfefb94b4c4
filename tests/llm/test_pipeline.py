"""Tests for the pipeline stages, using a corpus with injected synthetic documents."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from cartlake.llm.frames import store
from cartlake.llm.queries import SHARDS, read_table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import create_documents_df


@pytest.fixture(scope="module")
def after(spark, sample_dir):
    """Return the pipeline input and each stage's output, keyed by stage name."""
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    clean_df = (
        docs_df.join(labels_df.filter("quality = 1 AND toxic = 0"), "doc_id")
        .filter("n_chars > 3000")
        .orderBy("doc_id")
    )
    # Reverse the word order to get clean texts that are not near-duplicates of existing documents.
    first, second, third, fourth = (
        " ".join(row.text.split(" ")[::-1]) for row in clean_df.take(4)
    )
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    injected_rows = [
        (-9, first),
        (-9, first),
        (-8, first),
        (-7, f"{first} more"),
        (-6, f"{second} {benchmark_text}"),
    ]
    injected_rows += [
        (-5, "### ".join(fourth.split())),
        (-4, f"{fourth} idiot, stupid moron"),
        (-3, None),
        (-2, ""),
    ]
    injected_rows += [(None, third, None)]
    docs_df = docs_df.union(create_documents_df(spark, injected_rows))
    stage_outputs = {
        "input": store(
            docs_df.withColumns(
                {name: lit("mine") for name in ("keep", "leaks", "rate", "copy_no")}
            )
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = store(
            stage(spark, list(stage_outputs.values())[-1], sample_dir)
        )
    return stage_outputs


def select_injected_ids(docs_df):
    return docs_df.filter("doc_id < 0 OR doc_id IS NULL").select("doc_id")


def test_each_filter_drops_only_expected_injected_rows(after):
    assert_rows(select_injected_ids(after["quality"]), zip([-9, -9, -8, -7, -6, None]))
    assert_rows(select_injected_ids(after["near_duplicates"]), zip([-9, -6, None]))
    assert_rows(select_injected_ids(after["decontamination"]), zip([-9, None]))


def test_stages_preserve_schema_and_return_subset_of_input_rows(after):
    stage_outputs = list(after.values())
    for input_df, output_df in zip(
        stage_outputs[:-2], stage_outputs[1:-1], strict=True
    ):
        assert output_df.dtypes == input_df.dtypes and set(
            collect_rows(output_df)
        ) < set(collect_rows(input_df))
    assert after["mixing"].count() == pytest.approx(
        after["decontamination"].count(), rel=0.15
    )


def test_sharding_assigns_one_slot_per_mixed_row(after):
    assert_rows(after["sharding"].drop("shard", "slot"), after["mixing"])
    expected_slots = [(i % SHARDS, i // SHARDS) for i in range(after["mixing"].count())]
    assert_rows(after["sharding"].select("shard", "slot"), expected_slots)


def test_empty_tables_produce_no_shards(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
