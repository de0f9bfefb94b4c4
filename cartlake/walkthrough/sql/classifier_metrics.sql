-- uses: click_time_scores as scored, split_metrics
SELECT * FROM split_metrics
