"""Document quality scoring with hierarchical empirical Bayes, combining text classifiers with site-level priors.

A classifier gives each document a log-likelihood ratio. The resulting probabilities are summed by path and by host. A
host's rate is shrunk toward the corpus rate, and a path's toward its host rate, with prior strengths estimated from the
between-group variance. The path rate is then used as the document's prior. Each level uses a leave-one-out estimate,
so nothing is counted twice and the only page on a new host falls back to the corpus rate.

Edge cases: null text is treated as empty, and text without words is never kept. Long texts are not truncated. A null
host or path is grouped under the empty string. Every row is scored, so duplicate rows get identical results and null
IDs are preserved. Other columns are ignored. Without labels, every text that contains words is kept.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    regexp_extract,
    tanh,
    transform,
    xxhash64,
)

from cartlake.llm.frames import filter_by_keys, store
from cartlake.llm.text_classifier import (
    MAX_TRAINING_ROWS,
    Classifier,
    score_text,
    fit_classifiers,
)
from cartlake.llm.url_filter import url_host, url_path
from cartlake.operators.joins import join_summary

_MAX_PRIOR_STRENGTH = 1e9
# Clamp site priors so that they cannot override a likelihood ratio above 100:1.
_PRIOR_MARGIN = 0.01


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> dict[str, Classifier]:
    """Fit ``quality`` and ``civility`` classifiers on labels with ``doc_id``, ``quality`` and ``toxic`` (0 or 1)."""
    return fit_classifiers(
        docs,
        labels,
        {"quality": col("quality") == 1, "civility": col("toxic") == 0},
        max_rows,
    )


def site_of_url(url: Column) -> tuple[Column, Column]:
    """Return the URL's host and top-level directory, the two levels of the site hierarchy."""
    return url_host(url), regexp_extract(url_path(url), "^/([^/]*)/", 1)


def _estimate_prior_strength(
    ss_within: float,
    dof_within: int,
    ss_between: float,
    dof_between: int,
    variance_coeff: float,
) -> float:
    """Estimate the prior strength, in pseudo-documents, as the ratio of within-group to between-group variance.

    Takes sums of squares and their degrees of freedom. ``variance_coeff`` is the coefficient of the true between-group
    variance in the expected value of ``ss_between``. Groups that differ only by sampling noise are fully pooled.
    """
    if min(dof_within, dof_between, variance_coeff) <= 0:
        return _MAX_PRIOR_STRENGTH
    var_within = max(ss_within / dof_within, 0.0)
    var_between = (ss_between - dof_between * var_within) / variance_coeff
    return (
        min(max(var_within / var_between, 1.0), _MAX_PRIOR_STRENGTH)
        if var_between > 1e-12
        else _MAX_PRIOR_STRENGTH
    )


def _estimate_hyperparameters(
    stats: Row, classifier_idx: int
) -> tuple[float, float, float]:
    """Estimate one classifier's corpus rate and its host and path prior strengths by the method of moments."""
    if not stats.docs:
        return 0.5, _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH
    prob_sum, ss_doc, ss_path, ss_host = (
        stats[f"{name}{classifier_idx}"]
        for name in ("good", "by_doc", "by_path", "by_host")
    )
    n_docs = stats.docs
    n_paths = stats.paths
    n_hosts = stats.hosts
    return (
        prob_sum / n_docs,
        _estimate_prior_strength(
            ss_doc - ss_host,
            n_docs - n_hosts,
            ss_host - prob_sum**2 / n_docs,
            n_hosts - 1,
            n_docs - stats.host_mass / n_docs,
        ),
        _estimate_prior_strength(
            ss_doc - ss_path,
            n_docs - n_paths,
            ss_path - ss_host,
            n_paths - n_hosts,
            n_docs - stats.path_mass,
        ),
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def with_site_posteriors(evidence_df: DataFrame, priors: Sequence[float]) -> DataFrame:
    """Add ``posteriors`` to materialized rows of ``host``, ``path`` and ``evidence`` (one array entry per prior).

    Site statistics use partial aggregation and a skew-aware join. Only one row is collected to the driver.
    """
    indices = range(len(priors))
    doc_probs = [
        _sigmoid(col("evidence")[i] + math.log(prior / (1 - prior)))
        for i, prior in enumerate(priors)
    ]
    path_stats = store(
        evidence_df.groupBy("host", "path").agg(
            count("*").cast("double").alias("path_docs"),
            *[F.sum(doc_probs[i]).alias(f"path_good{i}") for i in indices],
            *[F.sum(doc_probs[i] ** 2).alias(f"path_squares{i}") for i in indices],
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        count("*").alias("paths"),
        F.sum("path_docs").alias("docs"),
        (F.sum(col("path_docs") ** 2) / F.sum("path_docs")).alias("path_mass"),
        *[F.sum(f"path_good{i}").alias(f"good{i}") for i in indices],
        *[F.sum(f"path_squares{i}").alias(f"by_doc{i}") for i in indices],
        *[
            F.sum(col(f"path_good{i}") ** 2 / col("path_docs")).alias(f"by_path{i}")
            for i in indices
        ],
    )
    corpus_stats = host_stats.agg(
        count("*").alias("hosts"),
        F.sum(col("docs") ** 2).alias("host_mass"),
        *[F.sum(name).alias(name) for name in host_stats.columns if name != "host"],
        *[
            F.sum(col(f"good{i}") ** 2 / col("docs")).alias(f"by_host{i}")
            for i in indices
        ],
    ).first()

    def compute_posterior(i: int) -> Column:
        corpus_rate, host_strength, path_strength = _estimate_hyperparameters(
            corpus_stats, i
        )
        path_prob_sum = col(f"path_good{i}")
        path_docs = col("path_docs")
        other_prob_sum = col(f"good{i}") - path_prob_sum
        other_docs = col("docs") - path_docs
        host_rate = (other_prob_sum + host_strength * corpus_rate) / (
            other_docs + host_strength
        )
        path_rate = (path_prob_sum - doc_probs[i] + path_strength * host_rate) / (
            path_docs - 1 + path_strength
        )
        prior = least(greatest(path_rate, lit(_PRIOR_MARGIN)), lit(1 - _PRIOR_MARGIN))
        return _sigmoid(col("evidence")[i] + log(prior / (1 - prior)))

    joined = join_summary(
        evidence_df, join_summary(path_stats, host_stats, ["host"]), ["host", "path"]
    )
    return joined.select(
        *evidence_df.columns,
        array(*map(compute_posterior, indices)).alias("posteriors"),
    )


def _site_keys(host: Column, path: Column) -> list[Column]:
    return [coalesce(level.cast("string"), lit("")) for level in (host, path)]


def _compute_scores(
    docs: DataFrame,
    model: dict[str, Classifier],
    host: Column,
    path: Column,
    threshold: float,
) -> DataFrame:
    host, path = _site_keys(host, path)
    evidence_df = docs.select(
        "doc_id",
        host.alias("host"),
        path.alias("path"),
        xxhash64("text", host, path).alias("content"),
        coalesce(col("text").rlike(r"\S"), lit(False)).alias("has_words"),
        score_text(col("text"), list(model.values())).alias("evidence"),
    )
    posteriors_df = with_site_posteriors(
        store(evidence_df), [classifier.prior for classifier in model.values()]
    )
    scores = transform("posteriors", lambda posterior: F.round(posterior, 9))
    return posteriors_df.select(
        "doc_id",
        "content",
        *[scores[i].alias(f"{name}_score") for i, name in enumerate(model)],
        (col("has_words") & (array_min(scores) >= threshold)).alias("keep"),
    )


def score_documents(
    docs: DataFrame,
    model: dict[str, Classifier],
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per document with ``doc_id``, each classifier's posterior as ``<name>_score``, and ``keep``.

    A document is kept if it contains words and all scores meet the threshold. ``host`` and ``path`` identify its site.
    """
    return _compute_scores(docs, model, host, path, threshold).drop("content")


def drop_rejected(
    docs: DataFrame,
    model: dict[str, Classifier],
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_documents`` marks as ``keep``, with all input columns."""
    rejected = (
        _compute_scores(docs, model, host, path, threshold)
        .filter(~col("keep"))
        .select("doc_id", "content")
    )
    return filter_by_keys(
        docs,
        [col("doc_id"), xxhash64("text", *_site_keys(host, path))],
        store(rejected),
        "left_anti",
    )
