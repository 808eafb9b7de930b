-- with: nodes, tokens, token_buckets, weights
SELECT paper_id, bucket, CAST(tf AS BIGINT) AS tf FROM tf
