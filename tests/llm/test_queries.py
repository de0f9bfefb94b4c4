"""Tests for the built-in corpus queries on a data directory, against SQL or Python reference implementations."""

import hashlib
import re
import zlib

import duckdb
import pytest

from cartlake.llm import expected, queries
from cartlake.sources.inputs import input_path
from tests.compare import assert_rows, collect_rows
from tests.llm.test_suffix_dedup import brute_force_dedup

# Maps each high-confidence secret type to its regex and the minimum length of its last capture group.
SECRET_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


@pytest.fixture(scope="module")
def database(sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark", "embeddings"):
        connection.read_parquet(input_path(sample_dir, name)).create_view(name)
    return connection


@pytest.fixture(scope="module")
def texts(database):
    return database.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.embedding_duplicates, expected.EMBEDDING_DUPLICATES_SQL),
        (queries.near_duplicate_classes, expected.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.url_verdicts, expected.URL_VERDICTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, database, query, statement):
    result_df = query(spark, sample_dir)
    sql_result = database.sql(statement)
    assert result_df.columns == sql_result.columns
    assert_rows(result_df, sql_result.fetchall())


def test_repeated_passages_match_brute_force_dedup(spark, sample_dir, texts):
    expected_rows = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(texts, 100)
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir), expected_rows)


def test_secret_report_counts_and_hashes_high_confidence_spans_without_python_udfs(
    spark, sample_dir, texts, written_plans
):
    def build_expected_report(text):
        spans = sorted(
            (match.start(), rule_index, secret_type, match.end())
            for rule_index, (secret_type, (pattern, min_length)) in enumerate(
                SECRET_RULES.items()
            )
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[match.lastindex]) >= min_length
        )
        serialized = ",".join(
            f"{secret_type}:{start}:{end}" for start, _, secret_type, end in spans
        )
        return (
            *[serialized.count(secret_type) for secret_type in SECRET_RULES],
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    assert_rows(
        queries.secret_report(spark, sample_dir).drop("spans"),
        [(doc_id, *build_expected_report(text)) for doc_id, text in texts],
    )
    assert not re.search("Python|Arrow|Pandas|RDD", "".join(written_plans))


def test_secret_report_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake.
    text = '😀 Token = "0123456789abcdef" AKIAMADEUP00MADEUP'
    spark.createDataFrame([(1, text)], "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:2:27,hex:11:27,access:29:47"
    expected_rows = [(1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)]
    assert_rows(queries.secret_report(spark, str(tmp_path)), expected_rows)


def test_shard_manifest_covers_all_documents_without_python_udfs(
    spark, sample_dir, texts, written_plans
):
    manifest_df = queries.shard_manifest(spark, sample_dir)
    expected_rows = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert_rows(manifest_df.drop("shard", "slot"), expected_rows)
    assert_rows(
        manifest_df.select("shard", "slot"),
        [(i % 16, i // 16) for i in range(len(texts))],
    )
    assert not re.search("Python|Arrow|Pandas|RDD", "".join(written_plans))


def test_flags_verbatim_benchmark_matches_with_few_extra_matches(
    spark, sample_dir, database
):
    sql_result = database.sql(
        "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    flagged_rows = collect_rows(
        queries.benchmark_leaks(spark, sample_dir)
        .where("contaminated")
        .select("doc_id", "item_ids")
    )
    flagged_pairs = {
        (doc_id, item_id) for doc_id, item_ids in flagged_rows for item_id in item_ids
    }
    verbatim_pairs = set(sql_result.fetchall())
    assert (
        verbatim_pairs
        and verbatim_pairs <= flagged_pairs
        and len(flagged_pairs) <= 1.2 * len(verbatim_pairs)
    )


def test_source_mix_resamples_input_and_quality_scores_cover_all_documents(
    spark, sample_dir, texts
):
    mixed_rows = collect_rows(
        queries.source_mix(spark, sample_dir).select("doc_id", "text")
    )
    assert set(mixed_rows) <= set(texts) and len(mixed_rows) == pytest.approx(
        len(texts), rel=0.15
    )
    assert_rows(
        queries.quality_scores(spark, sample_dir).select("doc_id"),
        [row[:1] for row in texts],
    )
