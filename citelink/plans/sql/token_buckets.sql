-- Hash bucket of every distinct token of the relation "tokens"(paper_id, token),
-- in plain SQL: 32-bit MurmurHash3 with seed 42 over the UTF-8 bytes, whole
-- little-endian 4-byte blocks first, then each trailing byte as a block of its
-- own (sign-extended), then the length and the standard finaliser; read as a
-- signed 32-bit integer and taken modulo 20000 (non-negative).
mm_bytes AS (
  SELECT token, octet_length(encode(token)) AS n,
         list_transform(range(octet_length(encode(token))),
                        lambda i: ('0x' || substr(hex(encode(token)), 2 * i + 1, 2))::INTEGER) AS b
  FROM (SELECT DISTINCT token FROM tokens)
),
mm_blocks AS (
  SELECT token, n, list_concat(
    list_transform(range(n // 4), lambda j: b[4 * j + 1]::HUGEINT + (b[4 * j + 2]::HUGEINT << 8)
                                          + (b[4 * j + 3]::HUGEINT << 16) + (b[4 * j + 4]::HUGEINT << 24)),
    list_transform(range(4 * (n // 4), n), lambda i: CASE WHEN b[i + 1] >= 128 THEN b[i + 1]::HUGEINT + 4294967040
                                                         ELSE b[i + 1]::HUGEINT END)) AS blocks
  FROM mm_bytes
),
mm_mixed AS (
  SELECT token, n, list_reduce(
    list_transform(blocks, lambda k: ((((((k * 3432918353) % 4294967296) << 15) | (((k * 3432918353) % 4294967296) >> 17))
                                      % 4294967296) * 461845907) % 4294967296),
    lambda h, k: ((((xor(h, k) << 13) | (xor(h, k) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296,
    42::HUGEINT) AS h
  FROM mm_blocks
),
mm_f1 AS (SELECT token, xor(h, n::HUGEINT) AS h FROM mm_mixed),
mm_f2 AS (SELECT token, (xor(h, h >> 16) * 2246822507) % 4294967296 AS h FROM mm_f1),
mm_f3 AS (SELECT token, (xor(h, h >> 13) * 3266489909) % 4294967296 AS h FROM mm_f2),
mm_f4 AS (SELECT token, xor(h, h >> 16) AS h FROM mm_f3),
token_buckets AS (
  SELECT token,
         CAST((((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 20000) + 20000) % 20000 AS INTEGER) AS bucket
  FROM mm_f4
)
