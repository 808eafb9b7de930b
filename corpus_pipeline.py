"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; what it returns is
written and read back as the next stage's docs. All stages but the last keep the columns
of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.llm import byte_bpe, corpus_jobs, domain_mixing, toxicity
from citelink.llm.line_dedup import drop_repeated_lines
from citelink.llm.minhash_dedup import without_near_duplicates
from citelink.llm.scratch import written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose expected severity counts as toxic."""
    model = toxicity.learn_severity(docs, corpus_jobs.toxicity_grades(spark, folder))
    return docs.where(toxicity.severity(docs, model) < corpus_jobs.TOXIC_SEVERITY)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document already holds."""
    kept = drop_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents until the languages have their shares of tokens; none is dropped."""
    classifier = domain_mixing.learn_domains(docs, docs.select("doc_id", F.col("lang").alias("domain")))
    mixed = domain_mixing.mixed(docs, classifier, corpus_jobs.LANGUAGE_WEIGHTS, least=1.0)
    uses = F.explode(F.sequence(F.lit(1), F.greatest(F.coalesce("uses", F.lit(1)), F.lit(1)))).alias("use")
    return mixed.select(*docs.columns, uses).drop("use")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text; tokens holds its ids as little-endian unsigned 32-bit integers."""
    rows = docs.select("doc_id", "lang", "source", "text")
    encoded = byte_bpe.encode(rows, corpus_jobs.read_vocabulary())
    return encoded.select("doc_id", "lang", "source", F.floor(F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_languages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = corpus_jobs.read_documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
