"""URL filtering with allow/block rules, falling back to a character n-gram classifier when no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 2**17

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Assigns ``verdict`` (``allow`` or ``block``) to URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the longest matching ``rule`` and its ``verdict``, or nulls.

    The host follows the first ``://`` and has A-Z lower-cased; the path excludes any query string or fragment.
    Both are empty for a null URL or one without ``://``. Among rules of equal length, ``block`` takes precedence.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return _with_host_and_path(pages).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


class UrlClassifier:
    """Logistic regression on the hashed character n-grams of host and path."""

    def __init__(self, model: LogisticRegressionModel | None) -> None:
        self.model = model

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_labels: int = 20_000, reg_param: float = 1e-4
    ) -> UrlClassifier:
        """Train on the distinct ``url`` and ``verdict`` pairs, sampled by hash down to at most ``max_labels``.

        Rows whose verdict is neither ``allow`` nor ``block`` are ignored. Without labels, every score is 0.
        """
        pairs_df = (
            labelled_df.filter(col("verdict").isin("allow", "block"))
            .select("url", "verdict")
            .distinct()
        )
        sample = (
            pairs_df.orderBy(xxhash64("url", "verdict")).limit(max_labels).toArrow()
        )
        if not len(sample):
            return cls(None)
        train_df = _with_features(
            _with_host_and_path(
                labelled_df.sparkSession.createDataFrame(sample).coalesce(1)
            )
        )
        estimator = LogisticRegression(
            family="binomial", regParam=reg_param, standardization=False, maxIter=20
        )
        return cls(
            estimator.fit(
                train_df.withColumn("label", (col("verdict") == "block").cast("double"))
            )
        )

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``score``, the probability that each ``url`` should be blocked."""
        if self.model is None:
            return pages.withColumn("score", lit(0.0))
        nested_df = pages.select("url", struct("*").alias("page"))
        scored_df = self.model.transform(_with_features(_with_host_and_path(nested_df)))
        page = col("page").withField("score", vector_to_array("probability")[1])
        return scored_df.select(page.alias("page")).select("page.*")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` columns.

    A matching rule sets the verdict; otherwise the URL is blocked if its score exceeds ``threshold``.
    Rows are classified independently, without a shuffle or deduplication. A null URL is treated as an empty one.
    Input columns are preserved unless a new column has the same name. Empty input gives an empty result.
    """
    model_verdict = when(col("score") > threshold, "block").otherwise("allow")
    return classifier.score(apply_rules(pages, rules)).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns(
        {"host": translate(host, _UPPER_CASE, _UPPER_CASE.lower()), "path": path}
    )


def _with_features(df: DataFrame) -> DataFrame:
    ngrams_df = df.withColumn(
        "grams",
        concat(
            *(
                _char_ngrams(column, n)
                for column in ("host", "path")
                for n in NGRAM_LENGTHS
            )
        ),
    )
    counts_df = HashingTF(
        inputCol="grams", outputCol="counts", numFeatures=NUM_FEATURES, binary=True
    ).transform(ngrams_df)
    return Normalizer(inputCol="counts", outputCol="features").transform(counts_df)


def _char_ngrams(column: str, length: int) -> Column:
    """Return the hashed character n-grams of a column padded with ``#``, which cannot occur in a host or path.

    The hash includes the column name to keep host and path features distinct.
    """
    ngrams = regexp_extract_all(
        concat(lit("#"), column, lit("#")), lit(f"(?s)(?=(.{{{length}}}))")
    )
    return transform(ngrams, lambda ngram: xxhash64(lit(column), ngram))
