"""URL filtering with explicit rules, falling back to logistic regression when no rule matches.

The features are hashed character n-grams of the host and path. The model is trained with Spark ML and its
weights are inlined as an array literal, so scoring is a single SQL expression with no Python UDF or shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.evaluation import array_literal
from moodwire.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket and a bias."""

    weights: tuple[float, ...]
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        ngrams = _ngram_hashes(host, path)
        num_buckets = F.lit(len(self.weights))

        def compute_margin(weights: Column) -> Column:
            """Sum the bias and n-gram weights. For 64-bit terms, ``hash`` matches ``HashingTF``'s bucket hash."""
            ngram_weights = F.transform(
                ngrams, lambda ngram: weights[F.pmod(F.hash(ngram), num_buckets)]
            )
            return F.aggregate(
                ngram_weights, F.lit(self.bias), lambda acc, weight: acc + weight
            )

        # Bind the array to a lambda argument so it isn't rebuilt per n-gram, even without constant folding.
        return 1 / (
            1
            + F.exp(
                -F.transform(
                    F.array(array_literal(self.weights, "double")), compute_margin
                )[0]
            )
        )


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def label_by_rules(
    pages: DataFrame, rules: Sequence[Rule], max_rows: int = 4000
) -> DataFrame:
    """Build a small training set of ``url`` and ``blocked`` from the rules, for use when no labelled data exists.

    Samples at most ``max_rows`` distinct URLs by hash. URLs that match no rule are labelled as
    allowed; otherwise the model would learn to block everything not covered by an allow rule.
    """
    url = F.col("url")
    is_blocked = _match_rule(extract_host(url), extract_path(url), rules)[
        "verdict"
    ].eqNullSafe(BLOCK)
    labelled = pages.select(url, is_blocked.alias("blocked")).dropna()
    return materialize(
        labelled.distinct().orderBy(F.xxhash64(url), url).limit(max_rows)
    )


def train_url_model(
    labelled: DataFrame, num_buckets: int = 1 << 14, l2: float = 0.02, steps: int = 30
) -> UrlModel:
    """Train a model on all rows of ``url`` and the boolean label ``blocked``.

    Rows with a null in either column are dropped, and duplicates are kept. Unless both classes
    are present, the model scores every URL as 0.5 and so blocks none.
    """
    url = F.col("url")
    examples = (
        labelled.select("url", "blocked")
        .dropna()
        .select(
            _ngram_hashes(extract_host(url), extract_path(url)).alias("grams"),
            F.col("blocked").cast("double").alias("label"),
        )
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return UrlModel((0.0,), 0.0)
    vectors = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_buckets
    ).transform(examples)
    model = LogisticRegression(regParam=l2, maxIter=steps, standardization=False).fit(
        vectors
    )
    return UrlModel(
        tuple(round(float(weight), 6) for weight in model.coefficients.toArray()),
        model.intercept,
    )


def with_url_verdict(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, the URL
    is blocked when its probability exceeds ``threshold``. A null or malformed URL gets an empty host
    and path and is scored by the model as usual. Duplicate rows are scored independently, and existing
    columns with the output names are overwritten.
    """
    host, path = F.col("host"), F.col("path")
    rule = _match_rule(host, path, rules)
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        pages.withColumns(
            {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
        )
        .withColumns(
            {
                "rule": rule["name"],
                "block_probability": model.block_probability(host, path),
            }
        )
        .withColumn("verdict", F.coalesce(rule["verdict"], model_verdict))
    )


def _match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)


def _ngram_hashes(host: Column, path: Column) -> Column:
    """Hash host and path n-grams in separate namespaces, so the same n-gram can have a different weight in each."""

    def hash_ngrams(part: str, text: Column, size: int) -> Column:
        ngrams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), 1)
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(part), ngram))

    parts = {"host": F.concat(F.lit("."), host, F.lit(".")), "path": F.lower(path)}
    return F.concat(
        *(
            hash_ngrams(part, text, size)
            for part, text in parts.items()
            for size in NGRAM_SIZES
        )
    )
