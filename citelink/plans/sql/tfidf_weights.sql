-- with: nodes, tokens, token_buckets, weights
SELECT paper_id, bucket, weight FROM weights
