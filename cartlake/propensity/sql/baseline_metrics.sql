-- uses: segment_rate_scores as scored, split_metrics
SELECT * FROM split_metrics
