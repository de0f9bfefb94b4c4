-- Classifier metrics per split of "scored", which has label, score and predicted. The AUC comes from mean ranks.
SELECT
    split,
    count(*) AS row_count,
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 1 AND predicted) AS true_pos,
    count(*) FILTER (label = 0 AND predicted) AS false_pos,
    count(*) FILTER (label = 1 AND NOT predicted) AS false_neg,
    count(*) FILTER (label = 0 AND NOT predicted) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS precision_score,
    true_pos / nullif(positives, 0) AS recall_score,
    2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1_score,
    (sum(label * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * (row_count - positives), 0) AS auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM scored
    WINDOW by_score AS (PARTITION BY split ORDER BY score)
)
GROUP BY split
