-- Term frequencies, IDF over the whole node table and unnormalised TF-IDF weights.
tf AS (
  SELECT t.paper_id, b.bucket, count(*) AS tf
  FROM tokens t JOIN token_buckets b ON b.token = t.token
  GROUP BY t.paper_id, b.bucket
),
idf AS (
  SELECT bucket, count(*) AS df, ln(((SELECT count(*) FROM nodes) + 1) / (count(*) + 1)) AS idf
  FROM tf GROUP BY bucket
),
weights AS (SELECT tf.paper_id, tf.bucket, tf.tf * idf.idf AS weight FROM tf JOIN idf ON idf.bucket = tf.bucket)
