"""Tests for the quality classifier on held-out documents and for the effect of site priors."""

import random

import pytest
from pyspark.sql.functions import avg, col, concat_ws, lit, when

from cartlake.llm.quality import (
    drop_rejected,
    fit_quality,
    score_documents,
    site_of_url,
    with_site_posteriors,
)
from cartlake.llm.queries import document_site, read_table
from cartlake.session import create_small_dataframe
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import create_documents_df, generate_text


@pytest.fixture(scope="module")
def model(spark, large_dir):
    """Fit the model on even doc IDs, using a dataset large enough to cover each language's toxic terms."""
    train_labels_df = read_table(spark, large_dir, "labels").filter("doc_id % 2 = 0")
    return fit_quality(read_table(spark, large_dir, "documents"), train_labels_df)


def test_classifies_held_out_documents_accurately(spark, large_dir, model):
    scored_df = score_documents(
        read_table(spark, large_dir, "documents"), model, *document_site()
    )
    held_out_df = scored_df.join(
        read_table(spark, large_dir, "labels").filter("doc_id % 2 = 1"), "doc_id"
    )
    is_correct = (col("quality_score") >= 0.5) == (col("quality") == 1)
    accuracy, clean_keep_rate, toxic_keep_rate = held_out_df.agg(
        avg(is_correct.cast("int")),
        avg(when((col("quality") == 1) & (col("toxic") == 0), col("keep").cast("int"))),
        avg(when(col("toxic") == 1, col("keep").cast("int"))),
    ).first()
    assert accuracy >= 0.97 and clean_keep_rate >= 0.98 and toxic_keep_rate <= 0.2


@pytest.mark.parametrize(("copies", "are_exact"), [(300, True), (3000, False)])
def test_duplicated_toxic_training_text_does_not_degrade_recall(
    spark, large_dir, model, copies, are_exact
):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    train_labels_df = labels_df.filter("doc_id % 2 = 0")
    test_labels_df = labels_df.filter("doc_id % 2 = 1")
    long_toxic_df = docs_df.join(train_labels_df, "doc_id").filter(
        "toxic = 1 AND quality = 1 AND n_chars > 8000"
    )
    text = long_toxic_df.orderBy("doc_id").first().text
    # The duplicates and their labels are synthetic.
    ids_df = spark.range(-copies, 0).toDF("doc_id")
    duplicates_df = ids_df.withColumn(
        "text", lit(text) if are_exact else concat_ws(" ", lit(text), "doc_id")
    )
    model_with_duplicates = fit_quality(
        docs_df.select("doc_id", "text").union(duplicates_df),
        train_labels_df.unionByName(
            ids_df.withColumns({"quality": lit(1), "toxic": lit(1)})
        ),
    )
    scored_df = score_documents(docs_df, model_with_duplicates, *document_site()).join(
        test_labels_df, "doc_id"
    )
    clean_keep_rate, toxic_keep_rate = scored_df.agg(
        avg(when((col("quality") == 1) & (col("toxic") == 0), col("keep").cast("int"))),
        avg(when(col("toxic") == 1, col("keep").cast("int"))),
    ).first()
    assert clean_keep_rate >= 0.98 and toxic_keep_rate <= 0.2
    assert (
        model_with_duplicates["civility"].words.tolist()
        == model["civility"].words.tolist()
    )


def test_keeps_all_discriminative_words_and_deduplicates_training_sample(spark):
    # The toxic terms are synthetic: 600 numbered words, each appearing in half of the toxic texts.
    rng = random.Random(2)
    toxic_terms = [f"insult{i}" for i in range(600)]
    rows = [
        (
            n,
            " ".join(
                [generate_text(rng, 20), *rng.sample(toxic_terms[n % 2 :: 2], 300)]
            ),
        )
        for n in range(100)
    ]
    rows += [(n, generate_text(rng, 320)) for n in range(100, 200)]
    rows += [(n, rows[100][1]) for n in range(200, 2000)]
    labels_df = create_small_dataframe(
        spark,
        [(n, 1, int(n < 100)) for n, _ in rows],
        "doc_id bigint, quality int, toxic int",
    )
    civility_model = fit_quality(
        create_documents_df(spark, rows), labels_df, max_rows=200
    )["civility"]
    assert (~civility_model.speaks_for).sum() == len(
        toxic_terms
    ) and civility_model.prior == 0.5


def test_site_priors_shift_neutral_scores_with_shrinkage_for_sparse_sites(spark):
    rng = random.Random(1)
    sites = {
        ("good", "a"): (0.9, 200),
        ("good", "ads"): (0.1, 100),
        ("bad", "a"): (0.1, 200),
        ("sparse", "a"): (0, 1),
    }
    sites |= {("good", "b"): (0.9, 400)} | {
        (f"other{n}", "a"): (0.3 + n / 50, 50) for n in range(20)
    }
    rows = [
        (*site, [8.0 if rng.random() < rate else -8.0])
        for site, (rate, size) in sites.items()
        for _ in range(size)
    ]
    rows += [(*site, [0.0]) for site in [*sites, ("bad", "new"), ("unseen", "a")]]
    scored_df = with_site_posteriors(
        create_small_dataframe(
            spark, rows, "host string, path string, evidence array<double>"
        ),
        [0.5],
    )
    scores = {
        (host, path): posteriors[0]
        for host, path, _, posteriors in collect_rows(
            scored_df.filter("evidence[0] = 0")
        )
    }
    assert (
        scores["good", "a"] > 0.8
        and scores["good", "ads"] < 0.25
        and scores["bad", "new"] < 0.25
    )
    assert scores["bad", "a"] < scores["sparse", "a"] < scores["unseen", "a"]
    assert scores["unseen", "a"] == pytest.approx(
        sum(row[2][0] > 0 for row in rows) / len(rows), abs=0.02
    )


def test_edge_case_rows_are_classified_individually(spark, sample_dir, model):
    clean_labels_df = read_table(spark, sample_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    texts = (
        read_table(spark, sample_dir, "documents")
        .join(clean_labels_df, "doc_id")
        .filter("n_chars > 2000")
    )
    texts = [row.text for row in texts.orderBy("doc_id").collect()]
    low_quality_text = "$$$ ".join(texts[0].split())
    clean_rows = [
        (1, texts[0]),
        (1, texts[0]),
        (None, texts[1], None),
        (2, "\n".join(texts)),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *clean_rows,
            (1, low_quality_text),
            (None, low_quality_text),
            (3, None),
            (4, ""),
            (5, " \n"),
        ],
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("host", "keep", "content", "key_0")}
    )
    result_df = drop_rejected(docs_df, model, *document_site())
    assert_rows(
        result_df.select("doc_id", "text", "keep"),
        [(*row[:2], "mine") for row in clean_rows],
    )
    assert_rows(drop_rejected(docs_df.limit(0), model, *document_site()), [])


@pytest.mark.parametrize(
    "labels", [[], [(None, 0, 1), (1, None, None), (2, 1, 0), (2, 1, 0), (99, 0, 1)]]
)
def test_keeps_all_documents_when_training_data_lacks_a_class(spark, labels):
    docs_df = create_documents_df(
        spark,
        [(doc_id, generate_text(random.Random(doc_id), 30)) for doc_id in range(5)],
    )
    model = fit_quality(
        docs_df,
        create_small_dataframe(spark, labels, "doc_id bigint, quality int, toxic int"),
    )
    assert_rows(drop_rejected(docs_df, model, *document_site()), docs_df)


def test_extracts_host_and_top_level_directory_from_url(spark):
    urls_df = create_small_dataframe(
        spark,
        [("https://A.test/en/1/2?x",), ("https://a.test/page",), (None,)],
        "url string",
    )
    assert_rows(
        urls_df.select(*site_of_url(col("url"))),
        [("a.test", "en"), ("a.test", ""), ("", "")],
    )
