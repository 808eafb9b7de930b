"""Mixing a corpus to target weights of its domains, with soft membership.

A classifier trained on labelled documents gives every document a probability for each
domain. Projected-gradient least squares then finds how often to use each document, so
that the expected tokens of every domain meet its target. A document's rate depends on
its probabilities alone, so each step is one aggregation and nothing but one number per
domain reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.llm.scratch import sample_per_class, written

WORD_BUCKETS = 4096
# Labelled documents of each domain that the classifier is trained on.
SAMPLE_PER_DOMAIN = 500
STEPS = 12
# Bytes per word from which a text counts as written without spaces.
UNSPACED_BYTES = 16


def _words(text: Column) -> Column:
    """Lower-case words between white space, or the characters of a text written without spaces; at least one."""
    text = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.split(F.btrim(text, F.lit(" \t\n\r\f")), r"\s+")
    return F.when(F.octet_length(text) < UNSPACED_BYTES * F.size(spaced), spaced).otherwise(F.split(text, ""))


def _word_features(docs: DataFrame) -> DataFrame:
    """Add words (array) and features (hashed word counts of length 1)."""
    docs = docs.withColumn("__words", _words(F.col("text")))
    counted = HashingTF(numFeatures=WORD_BUCKETS, inputCol="__words", outputCol="__counts").transform(docs)
    return Normalizer(inputCol="__counts", outputCol="__features").transform(counted)


@dataclass
class DomainClassifier:
    domains: list[str]
    model: LogisticRegressionModel | None

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Add __tokens (words of the text, or characters if it has no spaces) and __domains (a probability for each domain)."""
        names = docs.columns
        if self.model is None:
            even = F.array(*[F.lit(1.0 / len(self.domains))] * len(self.domains)) if self.domains else F.array().cast("array<double>")
            return docs.withColumn("__tokens", F.size(_words(F.col("text")))).withColumn("__domains", even)
        scored = self.model.transform(_word_features(docs))
        chances = vector_to_array(F.col("__chances")).alias("__domains")
        return scored.select(*[F.col(f"`{c}`") for c in names], F.size("__words").alias("__tokens"), chances)


def learn_domains(docs: DataFrame, labels: DataFrame, per_domain: int = SAMPLE_PER_DOMAIN) -> DomainClassifier:
    """Train on labels (doc_id, domain) of docs (doc_id, text), at most per_domain of each.

    With one domain or none there is nothing to tell apart, and all documents share it.
    """
    chosen = sample_per_class(labels.select("doc_id", "domain"), "domain", per_domain)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", "text")
    rows = written(rows, "domain_samples")
    domains = sorted(row["domain"] for row in rows.select("domain").distinct().collect())
    if len(domains) < 2:
        return DomainClassifier(domains, None)
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    learner = LogisticRegression(
        featuresCol="__features", labelCol="number", probabilityCol="__chances", rawPredictionCol="__raw", predictionCol="__best",
        family="multinomial", maxIter=30, regParam=1e-3,
    )
    return DomainClassifier(domains, learner.fit(_word_features(rows.withColumn("number", number.cast("double")))))


def _wish(prices: list[float]) -> Column:
    """Uses per document before they are held within bounds: 1 plus the price of each domain times its probability."""
    wish = F.lit(1.0)
    for i, price in enumerate(prices):
        wish = wish + F.col("__domains")[i] * F.lit(float(price))
    return wish


def rate(prices: list[float], least: float, most: float | None = None) -> Column:
    """Uses per document, at least `least` and, if it is given, at most `most`."""
    wish = _wish(prices) if most is None else F.least(F.lit(float(most)), _wish(prices))
    return F.greatest(F.lit(float(least)), wish)


def _solve(matrix: list[list[float]], right: list[float]) -> list[float]:
    """Solve a small system of one equation per domain."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = max(range(i, len(rows)), key=lambda r: abs(rows[r][i]))
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


@dataclass
class Fit:
    """Prices, and for each domain the tokens wanted and the expected tokens reached at these prices."""

    prices: list[float]
    wanted: list[float]
    reached: list[float]


def fit_prices(scored: DataFrame, weights: list[float], least: float = 0.0, most: float | None = None) -> Fit:
    """Prices at which the domains' expected tokens come closest to their weights.

    scored has __tokens and __domains. The wanted total is the corpus as it is. With rates
    of at least 1 it grows until no domain holds more than its share, as documents that
    are repeated for one domain also add to the others. Each step sums the expected
    tokens under the current rates, projected into their bounds, and moves the prices
    against the gap, scaled by how the domains overlap in documents within the bounds.
    """
    count = len(weights)
    expected = lambda d: F.col("__tokens") * F.col("__domains")[d]
    first = scored.agg(*[F.sum(expected(d)) for d in range(count)]).first() if count else []
    if not count or not first[0]:
        return Fit([0.0] * count, [0.0] * count, [0.0] * count)
    wanted = total = sum(first)
    prices, best = [0.0] * count, None
    for _ in range(STEPS):
        free = _wish(prices) >= least
        if most is not None:
            free = free & (_wish(prices) <= most)
        sums = [F.sum(expected(d) * rate(prices, least, most)) for d in range(count)]
        overlap = [F.sum(F.when(free, expected(a) * F.col("__domains")[b]).otherwise(0.0)) for a in range(count) for b in range(count)]
        found = scored.agg(*sums, *overlap).first()
        reached, overlap = list(found[:count]), found[count:]
        if least >= 1:
            wanted = max(wanted, *[r / w for r, w in zip(reached, weights) if w > 0])
        gaps = [w * wanted - r for w, r in zip(weights, reached)]
        miss = max(map(abs, gaps)) / wanted
        if best is None or miss < best[0]:
            best = miss, Fit(prices, [w * wanted for w in weights], reached)
        if miss < 1e-4:
            break
        scale = [[overlap[a * count + b] + (1e-3 * first[a] + 1e-6 * total if a == b else 0) for b in range(count)] for a in range(count)]
        prices = [p + step for p, step in zip(prices, _solve(scale, gaps))]
    return best[1]


def uses(key: str = "doc_id") -> Column:
    """How many times to use a document: its rate, rounded up or down by a hash of its key."""
    luck = F.pmod(F.xxhash64(F.col(key), F.lit(5)), F.lit(1 << 30)) / (1 << 30)
    return F.floor(F.col("rate") + luck).cast("int")


def mixed_with_totals(
    docs: DataFrame, classifier: DomainClassifier, weights: dict[str, float], least: float = 0.0, most: float | None = None
) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """The documents as from mixed(), and the tokens wanted and reached of each domain.

    With rates of at most `most`, a small domain may stay below its target.
    """
    names = [c for c in docs.columns if c not in ("tokens", "domains", "rate", "uses")]
    shares = [max(0.0, weights.get(d, 0.0)) for d in classifier.domains]
    shares = [s / (sum(shares) or 1) for s in shares]
    scored = written(classifier.posteriors(docs.select(*[F.col(f"`{c}`") for c in names])), "domain_posteriors")
    fit = fit_prices(scored.select("__tokens", "__domains"), shares, least, most)
    domains = F.map_from_arrays(F.array(*map(F.lit, classifier.domains)).cast("array<string>"), "__domains")
    scored = scored.withColumn("rate", rate(fit.prices, least, most))
    scored = scored.select(*[F.col(f"`{c}`") for c in names], F.col("__tokens").cast("long").alias("tokens"), domains.alias("domains"), "rate", uses().alias("uses"))
    return scored, dict(zip(classifier.domains, zip(fit.wanted, fit.reached)))


def mixed(docs: DataFrame, classifier: DomainClassifier, weights: dict[str, float], least: float = 0.0) -> DataFrame:
    """Add tokens, domains (map from domain to probability), rate and uses to the documents.

    weights are the wanted shares of tokens; they are scaled to sum to 1, and a domain
    without one gets none. A document is used as often as its domains need it, at least
    `least` times. A null or empty text counts one token. Repeated rows get equal rates.
    Columns with the added names are replaced.
    """
    return mixed_with_totals(docs, classifier, weights, least)[0]
