-- Each labelled row, scored by the train rate of its device and NPS score.
-- uses: propensity_training_set
SELECT split, label, coalesce(segment_rate, base_rate) AS score, score > base_rate AS predicted
FROM (
    SELECT
        *,
        sum(train_label) OVER segment / count(train_label) OVER segment AS segment_rate,
        coalesce(sum(train_label) OVER () / count(train_label) OVER (), 0) AS base_rate
    FROM (SELECT *, CASE WHEN split = 'train' THEN label END AS train_label FROM propensity_training_set)
    WINDOW segment AS (PARTITION BY device, nps_score)
)
