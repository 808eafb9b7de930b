"""Readers of headerless delimited text with declared schemas and a quarantine.

Nothing is inferred: every column has a declared type, so a file is read in
one pass and ids wider than 32 bits survive. Lines that do not parse into the
declared fields (too few or too many fields, or a value of the wrong type) are
returned separately with their raw text instead of being dropped or shifted.

Spark refuses a scan whose only column is the raw-line column, so a quarantine
frame is meant to be written out (or collected when small) with its columns,
not counted on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citelink import schemas

CORRUPT = "_corrupt_record"

# Marks a null field: an empty unquoted field is read as this value and then
# turned into null, while a quoted empty field stays the empty string. The NUL
# character cannot occur in the text fields being read.
NULL_MARK = "\u0000"

PAIR_TEXT = T.StructType([
    T.StructField("s_id", T.LongType()),
    T.StructField("t_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])
EDGE_TEXT = T.StructType([
    T.StructField("citing_id", T.LongType()),
    T.StructField("cited_id", T.LongType()),
])


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])


def _split(df: DataFrame, columns, sep: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows and quarantined lines; with sep, a line that lacks any field is quarantined too."""
    usable, line = F.col(CORRUPT).isNull(), F.col(CORRUPT)
    if sep is not None:
        # Such a line counts as parsed, so its text is put together again from its fields.
        fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
        line = F.coalesce(line, F.concat_ws(sep, *fields))
        for c in columns:
            usable = usable & F.col(c).isNotNull()
    # The quarantine keeps the raw line next to whatever parsed from it.
    return df.filter(usable).select(*columns), df.filter(~usable).select(line.alias("line"), *columns)


def _csv(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    reader = spark.read.schema(_with_corrupt(schema)).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_papers_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Paper metadata from comma-separated text: (rows, quarantined lines).

    Fields holding commas, quotes or line breaks are quoted with doubled inner
    quotes; an empty unquoted field is null and a quoted empty field is ''.
    White space, tabs and line breaks inside fields are kept.
    """
    df = _csv(
        spark,
        path,
        schemas.PAPERS_TEXT,
        sep=",",
        quote='"',
        escape='"',
        multiLine=True,
        # Named, or the parser takes the first line break it meets, even one inside a field.
        lineSep="\n",
        nullValue=NULL_MARK,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return _split(df, schemas.PAPERS_TEXT.fieldNames())


def read_labeled_pairs_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """'s_id t_id label' lines: (rows with a double label, quarantined lines)."""
    df = _csv(spark, path, PAIR_TEXT, sep=" ", quote="")
    good, bad = _split(df, ["s_id", "t_id", "label"], " ")
    return good.select("s_id", "t_id", F.col("label").cast("double").alias("label")), bad


def read_candidate_pairs_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """'s_id t_id' lines: (rows, quarantined lines)."""
    df = _csv(spark, path, schemas.CANDIDATE_PAIRS, sep=" ", quote="")
    return _split(df, ["s_id", "t_id"], " ")


def read_citation_edges_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Tab-separated 'citing cited' lines, '#' lines skipped: (true edges labelled 1.0, quarantined lines)."""
    df = _csv(spark, path, EDGE_TEXT, sep="\t", quote="", comment="#")
    good, bad = _split(df, ["citing_id", "cited_id"], "\t")
    return good.select(F.col("citing_id").alias("s_id"), F.col("cited_id").alias("t_id"), F.lit(1.0).alias("label")), bad
