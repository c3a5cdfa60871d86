"""Score toxicity by matching clauses against a weighted grammar.

A text's evidence is the sum of its matched clauses' weights. The evidence determines the odds that the text is toxic,
on top of a base rate for toxicity that the grammar cannot detect. Labels are used to learn additional insults and tune
the weights. They also calibrate the effect of multiple matches and the discount for chance matches in long texts.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, length, xxhash64

from ridelens.llm.arrays import odd_multipliers, shingle_hashes
from ridelens.llm.clause_grammar import (
    CLAUSE_BIAS,
    CLAUSE_BREAK,
    LETTERS,
    PRIOR_WEIGHTS,
    Tag,
    Transducer,
    clause_grammar,
)
from ridelens.llm.expressions import with_struct_fields
from ridelens.llm.lexicon import Lexicon, learn_insults
from ridelens.llm.workers import make_arrow_udf, as_strings, map_batches, text_chunks
from ridelens.runtime import ScratchSpace

TOXICITY_THRESHOLD = 0.3

# The prior assumes that 1% of unmatched texts are toxic, and has the weight of 20 examples.
_PRIOR_BASE_RATE = 0.01
_PRIOR_EXAMPLES = 20

# Prior standard deviations for the grammar weights and the two exponents.
_WEIGHT_PRIOR_SCALE = 5.0
_POWER_PRIOR_SCALE = 1.0

_SHORT_TEXT_CHARS = 200

# Number of MinHashes over five-word shingles used to detect near-duplicate examples.
_N_DEDUP_HASHES = 16

# Line search step sizes for each parameter, in standard deviations.
_LINE_SEARCH_STEPS = np.linspace(-1.3, 1.3, 41) ** 3
_FITTING_SWEEPS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity scorer defined by a lexicon and grammar weights. The defaults work without any labels."""

    lexicon: Lexicon = field(default_factory=Lexicon.with_insults)
    weights: Mapping[Tag, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    base_rate: float = _PRIOR_BASE_RATE
    # Exponents for how the odds increase with evidence (repetition) and decrease with text length (dilution).
    repetition: float = 1.0
    dilution: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document using only its full text, without a shuffle.

        Adds ``score``, from 0 to 1, and ``matches``, the number of clauses matching each pattern, such as
        ``INSULT|TARGET``. Texts with no match, including null or empty ones, score the base rate. Identical texts
        get identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            results = [
                self._judge(text)
                for rows in text_chunks(texts)
                for text in as_strings(texts[rows])
            ]
            return pa.array(
                results,
                pa.struct(
                    {"score": pa.float64(), "matches": pa.map_(pa.string(), pa.int32())}
                ),
            )

        score_udf = make_arrow_udf(
            docs.sparkSession, score_batch, "score double, matches map<string, int>"
        )
        return with_struct_fields(docs, score_udf("text"))

    def matched_clauses(self, text: str) -> Iterator[tuple[Tag, float]]:
        """Yield the pattern and log-odds of each clause that contains an insult or a threat."""
        lowered = text.lower()
        if self.lexicon.may_offend(lowered):
            for clause in filter(self.lexicon.may_offend, CLAUSE_BREAK.split(lowered)):
                pattern, weight = self._grammar.read_clause(
                    map(self.lexicon.read, LETTERS.findall(clause))
                )
                if pattern:
                    yield Tag(pattern), CLAUSE_BIAS + weight

    def odds(self, evidence: np.ndarray, n_chars: np.ndarray) -> np.ndarray:
        """Return the odds that each text is toxic, given its clause evidence and length."""
        normalized_evidence = (
            evidence**self.repetition
            / (1 + n_chars / _SHORT_TEXT_CHARS) ** self.dilution
        )
        return self.base_rate / (1 - self.base_rate) + normalized_evidence

    @cached_property
    def _grammar(self) -> Transducer:
        return clause_grammar(self.weights)

    def _judge(self, text: str) -> tuple[float, list[tuple[str, int]]]:
        clauses = list(self.matched_clauses(text))
        odds = self.odds(
            sum(np.logaddexp(0, log_odds) for _, log_odds in clauses), len(text)
        )
        return odds / (1 + odds), sorted(
            Counter(pattern.name for pattern, _ in clauses).items()
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value (0 or 1) in ``labels``.

    Samples at most ``max_examples`` labels, taking those with the smallest id hashes. Null labels and ids are
    dropped. Labels are deduplicated by id, and an id is toxic if any of its labels is. Only one example is kept from
    each group of near-duplicates. Returns the default model if there are no labels.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    unique_labels = valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    sample = broadcast(
        unique_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .withColumnRenamed("doc_id", "example")
    )

    with ScratchSpace(docs.sparkSession) as scratch:
        texts = scratch.write(
            labelled.groupBy("example", "toxic").agg(F.max("text").alias("text"))
        )
        examples = texts.join(
            broadcast(scratch.write(_deduplicate_examples(texts))), "example"
        )
        lexicon = Lexicon.with_insults(learn_insults(examples))
        scored = (
            ToxicityModel(lexicon)
            .score(examples)
            .select("matches", length("text"), "toxic")
            .collect()
        )

    unmatched = [row.toxic for row in scored if not row.matches]
    base_rate = (sum(unmatched) + _PRIOR_BASE_RATE * _PRIOR_EXAMPLES) / (
        len(unmatched) + _PRIOR_EXAMPLES
    )
    return _fit_parameters(
        ToxicityModel(lexicon, base_rate=base_rate),
        [row for row in scored if row.matches],
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return the example ids to keep: those that are the lowest id for a majority of their MinHashes.

    Without deduplication, many copies of one toxic text would make every rare word in it look like an insult.
    """

    def compute_minhashes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batch["text"]):
            shingles = shingle_hashes(batch["text"][rows], 5)
            for hash_index, multiplier in enumerate(
                odd_multipliers(_N_DEDUP_HASHES, 0)
            ):
                minhashes = (
                    shingles.reduce(np.minimum, shingles.values * multiplier).view(
                        np.int64
                    )
                    + hash_index
                )
                yield pa.record_batch(
                    {"example": batch["example"][rows], "minhash": minhashes}
                )

    hashed = map_batches(
        examples.select("example", "text"),
        compute_minhashes,
        "example long, minhash long",
    )
    min_ids = hashed.groupBy("minhash").agg(F.min("example").alias("example"))
    return (
        min_ids.groupBy("example")
        .count()
        .filter(col("count") > _N_DEDUP_HASHES / 2)
        .select("example")
    )


def _fit_parameters(
    model: ToxicityModel, examples: list[tuple[Mapping[str, int], int, bool]]
) -> ToxicityModel:
    """Fit MAP estimates of the weights and exponents from each matched example's matches, length and label.

    The likelihood is flat far from its maximum, so this uses coordinate ascent with a grid search per parameter.
    """
    if not examples:
        return model
    matches, n_chars, is_toxic = map(np.array, zip(*examples))
    patterns = sorted(set().union(*matches))
    tag_matrix = np.array(
        [
            [tag.name in pattern.split("|") for tag in model.weights]
            for pattern in patterns
        ]
    )
    counts = np.array(
        [
            [doc_matches.get(pattern, 0) for pattern in patterns]
            for doc_matches in matches
        ]
    )

    def apply_deltas(deltas: np.ndarray) -> ToxicityModel:
        weights = dict(
            zip(
                model.weights,
                (
                    list(model.weights.values()) + _WEIGHT_PRIOR_SCALE * deltas[:-2]
                ).tolist(),
            )
        )
        repetition, dilution = (_POWER_PRIOR_SCALE * deltas[-2:]).tolist()
        return replace(
            model,
            weights=weights,
            repetition=math.exp(repetition),
            dilution=abs(dilution),
        )

    def log_posterior(deltas: np.ndarray) -> float:
        candidate = apply_deltas(deltas)
        evidence = counts @ np.logaddexp(
            0, CLAUSE_BIAS + tag_matrix @ list(candidate.weights.values())
        )
        odds = candidate.odds(evidence, n_chars)
        return np.log(odds[is_toxic]).sum() - np.log1p(odds).sum() - deltas @ deltas / 2

    best_deltas = np.zeros(len(model.weights) + 2)
    for direction in np.tile(np.eye(len(best_deltas)), (_FITTING_SWEEPS, 1)):
        best_deltas = max(
            best_deltas + np.outer(_LINE_SEARCH_STEPS, direction), key=log_posterior
        )
    return apply_deltas(best_deltas)
