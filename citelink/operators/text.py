"""Abstract text as sparse TF-IDF vectors, and text similarity of paper pairs.

A paper's vector is never a dense array. It is kept as one map per paper from
bucket to token count, made from the paper's own row without a shuffle, or as
rows (paper_id, bucket, weight) where a caller asks for them. Each distinct pair
joins the two maps by paper id, gets one row per bucket that both hold, and sums
the products of these rows before they are shuffled; the work per pair is bounded
by the length of two abstracts, and a paper named by many pairs is one row on the
map side, so adaptive execution can split its hot partition cheaply. Pairs carry counts and not weights, which take several times the space;
the IDF values are the same for all pairs and reach the tasks as one array.
The same product can be formed as a join on (paper_id, bucket) rows
(pair_dot_products). The IDF table has at most num_features rows, which is the
only reason it may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.functions.arrays import value_counts
from citelink.functions.text import DEFAULT_NUM_FEATURES, token_bucket, tokenize


def abstract_tokens(nodes: DataFrame) -> DataFrame:
    """(paper_id, tokens) for every node row."""
    return nodes.select("paper_id", tokenize(F.col("abstract")).alias("tokens"))


def bucket_type(num_features: int) -> str:
    """The smallest column type that holds every bucket."""
    return "smallint" if num_features <= 1 << 15 else "int"


def text_counts(nodes: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """(paper_id, vector): tokens per hash bucket as a map, for every row of nodes."""
    kind = bucket_type(num_features)
    buckets = F.transform(tokenize(F.col("abstract")), lambda token: token_bucket(token, num_features).cast(kind))
    return nodes.select("paper_id", value_counts(buckets).alias("vector"))


def count_rows(counts: DataFrame) -> DataFrame:
    """(paper_id, bucket, tf): the entries of text_counts as rows."""
    return counts.select("paper_id", F.explode("vector").alias("bucket", "tf")).select(
        "paper_id", F.col("bucket").cast("int").alias("bucket"), F.col("tf").cast("long").alias("tf")
    )


def term_frequencies(nodes: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """(paper_id, bucket, tf): tokens per hash bucket; papers without tokens get no rows."""
    return count_rows(text_counts(nodes, num_features))


def idf_table(tf: DataFrame, nodes: DataFrame) -> DataFrame:
    """(bucket, df, idf) with idf = ln((N + 1) / (df + 1)); N counts every node row."""
    n_docs = nodes.select(F.count(F.lit(1))).scalar()
    return (
        tf.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("df"))
        .select("bucket", "df", F.log((n_docs + 1) / (F.col("df") + 1)).alias("idf"))
    )


def squared_idf(idf: DataFrame) -> DataFrame:
    """One row with one array, which holds the square of each bucket's IDF at the bucket's place."""
    places = idf.agg(F.max("bucket").alias("last")).select(F.explode(F.sequence(F.lit(0), F.col("last"))).alias("bucket"))
    squares = idf.select("bucket", (F.col("idf") * F.col("idf")).alias("square"))
    entries = F.struct("bucket", F.coalesce("square", F.lit(0.0)).alias("square"))
    return places.join(squares, "bucket", "left").agg(F.array_sort(F.collect_list(entries))["square"].alias("squares"))


def tfidf_weights(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """(paper_id, bucket, weight) = tf x idf, not normalised."""
    return tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        "paper_id", "bucket", (F.col("tf") * F.col("idf")).alias("weight")
    )


def text_weights(nodes: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """TF-IDF rows of every node, with text statistics over the whole node table."""
    tf = term_frequencies(nodes, num_features)
    return tfidf_weights(tf, idf_table(tf, nodes))


def text_vectors(weights: DataFrame) -> DataFrame:
    """(paper_id, vector map<int, double>, norm): one packed sparse vector per paper.

    A vector has at most num_features entries, so the per-paper group is
    bounded by the hash width, not by the data.
    """
    return weights.groupBy("paper_id").agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "weight"))).alias("vector"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
    )


def scaled_sum(values, squares) -> F.Column:
    """Sum of a map<bucket, number>, each entry times its bucket's entry in the array squares."""
    scaled = F.transform_values(values, lambda bucket, v: v.cast("double") * F.get(squares, bucket.cast("int")))
    return F.aggregate(F.map_values(scaled), F.lit(0.0), lambda acc, v: acc + v)


def sparse_dot(a, b, squares=None) -> F.Column:
    """Dot product of two map<bucket, number> vectors; a missing bucket counts 0.

    With squares, an array of squared IDF values by bucket, the vectors hold token counts.
    """

    def product(bucket, x, y):
        both = x.cast("double") * y.cast("double")
        return F.coalesce(both if squares is None else both * F.get(squares, bucket.cast("int")), F.lit(0.0))

    return F.aggregate(F.map_values(F.map_zip_with(a, b, product)), F.lit(0.0), lambda acc, v: acc + v)


def vector_norms(weights: DataFrame) -> DataFrame:
    """(paper_id, norm): Euclidean length of each paper's TF-IDF vector."""
    return weights.groupBy("paper_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))


def pair_dot_products(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """(s_id, t_id, dot) for each distinct pair that shares at least one bucket."""
    p = pairs.select("s_id", "t_id").distinct()
    s_w = weights.select(F.col("paper_id").alias("s_id"), "bucket", F.col("weight").alias("w_s"))
    t_w = weights.select(F.col("paper_id").alias("t_id"), "bucket", F.col("weight").alias("w_t"))
    return (
        p.join(s_w, "s_id")
        .join(t_w, ["t_id", "bucket"])
        .groupBy("s_id", "t_id")
        .agg(F.sum(F.col("w_s") * F.col("w_t")).alias("dot"))
    )


def pair_text_similarity(
    pairs: DataFrame, weights: DataFrame | None = None, normalize: bool = False, counts: DataFrame | None = None, idf: DataFrame | None = None
) -> DataFrame:
    """(s_id, t_id, text_similarity) for each distinct pair.

    The default is the plain dot product of the two TF-IDF vectors, which is
    unbounded. normalize=True divides by both vector lengths (cosine), giving
    0 when either vector is all zero or missing. The vectors are given either as
    weights, or as the tables text_counts (counts) and idf_table (idf).
    """
    vectors = text_vectors(weights) if counts is None else counts
    squares = None

    def with_squares(df: DataFrame) -> DataFrame:
        return df if counts is None else df.withColumn("squares", squared_idf(idf).scalar())

    if counts is not None:
        squares = F.col("squares")
        if normalize:
            vectors = with_squares(vectors).select("paper_id", "vector", F.sqrt(sparse_dot(F.col("vector"), F.col("vector"), squares)).alias("norm"))
    norm = ["norm"] if normalize else []
    p = pairs.select("s_id", "t_id").distinct()
    s_vec, t_vec = (vectors.select(F.col("paper_id").alias(f"{end}_id"), *[F.col(c).alias(f"{end}_{c}") for c in ["vector", *norm]]) for end in "st")
    both = p.join(s_vec, "s_id", "left").join(t_vec, "t_id", "left")
    # With one key for the pair, a paper in very many pairs may still be split over several tasks.
    both = both.select(F.struct("s_id", "t_id", *[f"{end}_norm" for end in "st" if normalize]).alias("pair"), "s_vector", "t_vector")
    shared = F.array_intersect(F.map_keys("s_vector"), F.map_keys("t_vector"))
    rows = with_squares(both.select("pair", "s_vector", "t_vector", F.explode_outer(shared).alias("bucket")))
    product = F.col("s_vector")[F.col("bucket")].cast("double") * F.col("t_vector")[F.col("bucket")].cast("double")
    if squares is not None:
        product = product * F.get(squares, F.col("bucket").cast("int"))
    out = rows.groupBy("pair").agg(F.coalesce(F.sum(product), F.lit(0.0)).alias("dot")).select("pair.*", "dot")
    if not normalize:
        return out.select("s_id", "t_id", F.col("dot").alias("text_similarity"))
    denom = F.col("s_norm") * F.col("t_norm")
    cosine = F.when(denom > 0, F.col("dot") / denom).otherwise(F.lit(0.0))
    return out.select("s_id", "t_id", cosine.alias("text_similarity"))
