"""citelink: citation link prediction on Spark.

Loads paper metadata, a citation feed and labelled / candidate pairs, derives
graph, TF-IDF and metadata features for pairs of papers, fits and evaluates
classifiers and clusterings with Spark ML, and maintains citation statistics
from the feed as a stream. Every operator is a function from DataFrames to
DataFrames; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
