-- Each labelled row, scored by the length of its click.
-- uses: propensity_training_set
SELECT split, label, coalesce(click_seconds, 0) AS score, score > 60 AS predicted FROM propensity_training_set
