-- with: nodes, tokens, token_buckets, weights
SELECT bucket, CAST(df AS BIGINT) AS df, idf FROM idf
