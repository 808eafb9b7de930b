"""Jobs over a folder of corpus tables: documents, labels and embeddings as Parquet.

Each takes (spark, folder), runs one operator over the whole table and returns one row
per document (or per match), with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.llm import byte_bpe, domain_mixing, language_id, toxicity
from citelink.llm.balanced_shards import even_shards
from citelink.llm.collocations import collocations
from citelink.llm.kdtree_search import top_k
from citelink.llm.line_dedup import drop_repeated_lines
from citelink.llm.minhash_dedup import near_duplicates
from citelink.llm.repeated_spans import drop_repeated_spans
from citelink.llm.secret_scan import KNOWN_FORMS, find_secrets, learn_ratios

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 40
NEIGHBOURS = 20
QUERY_STEP = 20
# Shares of tokens that each language should have.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
# Expected grade from which a document counts as toxic.
TOXIC_SEVERITY = 0.5


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_vocabulary(folder: str | None = None) -> byte_bpe.Vocabulary:
    """The multilingual vocabulary in a folder of rank files, TOKENIZER_DIR by default."""
    return byte_bpe.Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, grade): 0 harmless, 1 toxic, 2 toxic and of low quality; null where unknown."""
    toxic = 2 - F.least(F.greatest(F.coalesce("quality", F.lit(1)), F.lit(0)), F.lit(1))
    grade = F.when(F.col("toxic") == 1, toxic).when(F.col("toxic") == 0, 0)
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", grade.cast("long").alias("grade"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each text's token ids, and the digest of what they decode to."""
    docs = byte_bpe.encode(read_documents(spark, folder).select("doc_id", "text"), read_vocabulary(), decoded="decoded")
    return docs.select(
        "doc_id",
        F.floor(F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards of equal row counts that keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same_text")
    )
    placed = even_shards(docs, "same_text", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth vector, by inner product of components in 1/64 steps."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite)
    found = top_k(vectors.select(F.col("vec_id").alias("id"), steps.alias("vector")), F.col("id") % QUERY_STEP == 0, NEIGHBOURS)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of known secrets in each text, a digest of their spans, and the spans of all secrets found."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = find_secrets(docs, learn_ratios(docs))
    known = F.filter("secrets", lambda s: s["place"] < len(KNOWN_FORMS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind, *_ in KNOWN_FORMS], F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of those with a known one."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language_id.learn_languages(docs.where(~held_out & F.col("lang").isNotNull()))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.nearest").alias("lang_pred"), "found.score", "found.rejected")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document before and after repeats of earlier documents are dropped."""
    docs = drop_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    model = toxicity.learn_severity(docs, toxicity_grades(spark, folder))
    scored = docs.select("doc_id", toxicity.severity(docs, model).alias("severity"))
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC_SEVERITY).alias("toxic"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the languages get their shares of tokens."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    classifier = domain_mixing.learn_domains(docs, docs.select("doc_id", F.col("lang").alias("domain")))
    return domain_mixing.mixed(docs.select("doc_id", "text"), classifier, LANGUAGE_WEIGHTS).drop("text")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document before and after passages of earlier documents are removed."""
    docs = drop_repeated_spans(read_documents(spark, folder).select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations(read_documents(spark, folder))
