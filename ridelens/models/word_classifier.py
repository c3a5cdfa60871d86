"""Naive Bayes text classifier. The model is stored as a DataFrame, so it scales to any vocabulary size."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    lit,
    log,
)

from ridelens.functions.numeric import count_where
from ridelens.operators.joins import join_dimension
from ridelens.runtime import materialize

# Log-likelihood ratios are stored as fixed-point integers in this unit. Unlike floating-point sums, integer sums
# are order-independent, so documents with the same words get exactly the same probability.
_EVIDENCE_UNIT = 1e-9


@dataclass(frozen=True)
class WordClassifier:
    """Binary Naive Bayes model: the prior log-odds of class 1 and each term's log-likelihood ratio (``evidence``)."""

    prior: float
    evidence: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, words_col: str, label_col: str, smoothing: float = 1.0
    ) -> "WordClassifier":
        """Fit on documents labeled 0 or 1. Words are deduplicated per document so repetition cannot dominate."""
        # Append a null sentinel term to each document to count documents per class in the same pass.
        terms = df.select(
            label_col,
            explode(array_append(array_distinct(words_col), lit(None))).alias("term"),
        )
        class_counts = [
            count_if(col(label_col) == label).alias(f"n_{label}") for label in (0, 1)
        ]
        term_counts = materialize(
            terms.groupBy("term").agg(*class_counts), "word-counts"
        )
        is_word = col("term").isNotNull()
        n_docs_0, n_docs_1, n_words_0, n_words_1, vocab_size = term_counts.agg(
            *[
                count_where(condition, column)
                for condition in (~is_word, is_word)
                for column in ("n_0", "n_1")
            ],
            count("term"),
        ).first()

        likelihood_0 = (col("n_0") + smoothing) / (n_words_0 + smoothing * vocab_size)
        likelihood_1 = (col("n_1") + smoothing) / (n_words_1 + smoothing * vocab_size)
        log_ratio = (
            F.round(log(likelihood_1 / likelihood_0) / _EVIDENCE_UNIT)
            .cast("bigint")
            .alias("evidence")
        )
        prior = math.log((n_docs_1 + smoothing) / (n_docs_0 + smoothing))
        return cls(prior, term_counts.filter(is_word).select("term", log_ratio))

    def score(self, df: DataFrame, words_col: str, output_col: str) -> DataFrame:
        """Replace ``words_col`` with the probability of class 1. The other columns must uniquely identify each row."""
        key_cols = [column for column in df.columns if column != words_col]
        terms = df.select(
            *key_cols, explode_outer(array_distinct(words_col)).alias("term")
        )
        log_odds = self.prior + coalesce(F.sum("evidence"), lit(0)) * _EVIDENCE_UNIT
        weighted_terms = join_dimension(terms, self.evidence, "term", "left")
        return weighted_terms.groupBy(*key_cols).agg(
            (1 / (1 + exp(-log_odds))).alias(output_col)
        )
