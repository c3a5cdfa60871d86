"""Language identification: predict the language whose character model has the lowest per-symbol cross-entropy.

Even the best model may fit poorly, for example on junk text or an unseen language. To detect this, initial models are
trained with a calibration set held out, which is used to measure how well texts fit their own language. A text is
rejected if it fits worse than nearly all calibration texts. The final models are trained on the full training set.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from ridelens.llm.expressions import with_struct_fields
from ridelens.llm.kneser_ney import CharacterModel, estimate_models, extract_ngrams
from ridelens.llm.workers import make_arrow_udf, map_batches, text_chunks
from ridelens.operators.small_tables import create_local_df
from ridelens.runtime import ScratchSpace

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_symbols long, typicality double, rejected boolean"

# Each distinct n-gram of a chunk is looked up once, so larger chunks are cheaper.
_CHUNK_BYTES = 4 << 20

_CALIBRATION_MODULUS = 10
_N_QUANTILES = 1000

# Cross-entropy variance is dominated by sampling noise in short texts, and by style beyond roughly this many symbols.
_STYLE_SYMBOLS = 1000


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, with calibration statistics for rejecting outliers."""

    models: Mapping[str, CharacterModel]
    usual_entropies: Mapping[str, float] = field(default_factory=dict)
    misfit_quantiles: tuple[float, ...] = ()

    def identify(self, docs: DataFrame, rejection_rate: float = 0.01) -> DataFrame:
        """Predict the language of each document from its full text alone, without a shuffle.

        Adds ``lang_pred``; its ``score`` from 0 to 1, relative to the known languages; its ``cross_entropy`` in bits
        over the text's ``n_symbols``; ``typicality``, the fraction of calibration texts with an equal or worse fit;
        and ``rejected``, which is true for about ``rejection_rate`` of the texts in known languages.

        Null texts and texts without letters are labelled ``und``, scored 0 and rejected, as are all texts if there are
        no trained models. Ties go to the first language in code point order. Duplicate rows get identical results.
        """
        broadcast_identifier = docs.sparkSession.sparkContext.broadcast(self)

        def predict(texts: pa.Array) -> pa.Array:
            chunks = text_chunks(texts, _CHUNK_BYTES)
            return pa.concat_arrays(
                [
                    broadcast_identifier.value._guess(texts[rows], rejection_rate)
                    for rows in chunks
                ]
            )

        return with_struct_fields(
            docs, make_arrow_udf(docs.sparkSession, predict, _PREDICTION_SCHEMA)("text")
        )

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return an (n_texts, n_models) matrix of cross-entropies in bits per symbol, and each text's symbol count."""
        ngrams = extract_ngrams(texts)
        encoded = pa.array(ngrams.values).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        bits = np.zeros((len(texts), len(self.models)))
        for column, model in enumerate(self.models.values()):
            bits[:, column] = -ngrams.reduce(
                np.add, np.log2(model.probabilities(distinct)).take(indices)
            )
        return bits / np.maximum(ngrams.lengths, 1)[:, None], ngrams.lengths

    def _guess(self, texts: pa.Array, rejection_rate: float) -> pa.StructArray:
        entropies, n_symbols = self.cross_entropies(texts)
        languages = [*self.models, UNDETERMINED]
        is_unknown = (n_symbols == 0) | (not self.models)
        candidates = np.column_stack([entropies, np.where(is_unknown, -1.0, np.inf)])
        best = candidates.argmin(axis=1)
        min_entropy = candidates.min(axis=1)
        # Symbols are strongly correlated, so scale the log-odds by the square root of the symbol count.
        odds = np.exp2(
            (min_entropy[:, None] - candidates)
            * np.sqrt(np.maximum(n_symbols, 1))[:, None]
        )

        baselines = np.array(
            [self.usual_entropies.get(language, np.inf) for language in languages]
        )
        rank = np.searchsorted(
            self.misfit_quantiles,
            _normalized_excess_entropy(
                min_entropy, baselines[best], np.maximum(n_symbols, 1)
            ),
        )
        typicality = np.where(
            is_unknown, 0.0, 1 - rank / (len(self.misfit_quantiles) + 1)
        )
        columns = {
            "lang_pred": pa.array(languages).take(best),
            "score": np.where(is_unknown, 0.0, 1 / odds.sum(axis=1)),
            "cross_entropy": pa.array(min_entropy, mask=is_unknown),
            "n_symbols": n_symbols,
            "typicality": typicality,
            "rejected": is_unknown | (typicality < rejection_rate),
        }
        return pa.record_batch(columns).to_struct_array()


def train_language_identifier(
    examples: DataFrame, max_ngrams: int = 2_000_000
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    ``max_ngrams`` limits the size of the models, which are broadcast to every executor. All n-grams are still counted.
    """
    is_holdout = pmod(xxhash64("text"), _CALIBRATION_MODULUS) == 0
    labelled = examples.select("text", "lang", is_holdout.alias("calibrates")).dropna()
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, calibrates boolean, ngram long, n long"
    )
    sums = F.sum("n").alias("n"), F.sum(when(~col("calibrates"), col("n"))).alias(
        "n_first"
    )

    with ScratchSpace(examples.sparkSession) as scratch:
        counts = scratch.write(partial_counts.groupBy("lang", "ngram").agg(*sums))
        train_counts = counts.select(
            "lang", "ngram", col("n_first").alias("n")
        ).dropna()
        uncalibrated = LanguageIdentifier(estimate_models(train_counts, max_ngrams))
        predictions = scratch.write(
            uncalibrated.identify(labelled.filter("calibrates")).drop("text")
        )
        calibrated = _calibrate(
            uncalibrated, predictions.filter(col("lang") == col("lang_pred")).dropna()
        )
        return replace(
            calibrated, models=estimate_models(counts.drop("n_first"), max_ngrams)
        )


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for group in (
        pa.table(batch)
        .group_by(["lang", "calibrates"], use_threads=False)
        .aggregate([])
        .to_pylist()
    ):
        texts = batch["text"].filter(
            pc.and_(*(pc.equal(batch[name], value) for name, value in group.items()))
        )
        chunk_counts = [
            np.unique(extract_ngrams(texts[rows]).values, return_counts=True)
            for rows in text_chunks(texts)
        ]
        chunk_ngrams, counts = map(np.concatenate, zip(*chunk_counts))
        ngrams, inverse = np.unique(chunk_ngrams, return_inverse=True)
        group_cols = {
            name: pa.repeat(value, len(ngrams)) for name, value in group.items()
        }
        yield pa.record_batch(
            group_cols
            | {
                "ngram": ngrams.view(np.int64),
                "n": np.bincount(inverse, counts).astype(int),
            }
        )


def _normalized_excess_entropy(entropy, baseline_entropy, n_symbols):
    """Return the cross-entropy in excess of the baseline, normalized for text length. Accepts arrays or Columns."""
    return (entropy - baseline_entropy) / (1 / n_symbols + 1 / _STYLE_SYMBOLS) ** 0.5


def _calibrate(
    identifier: LanguageIdentifier, predictions: DataFrame
) -> LanguageIdentifier:
    """Estimate per-language baseline entropies and excess entropy quantiles from held-out predictions."""
    medians = (
        predictions.groupBy("lang")
        .agg(percentile_approx("cross_entropy", 0.5), F.count("*"))
        .collect()
    )
    if not medians:
        return identifier
    baselines = {language: median for language, median, _ in medians}
    # A small calibration set yields few quantiles, which limits how low a text's typicality can be.
    n_quantiles = min(sum(count for _, _, count in medians), _N_QUANTILES)
    quantile_levels = [(i + 0.5) / n_quantiles for i in range(n_quantiles)]
    baselines_df = create_local_df(
        predictions.sparkSession, baselines.items(), "lang string, usual double"
    )
    excess_entropy = _normalized_excess_entropy(
        col("cross_entropy"), col("usual"), col("n_symbols")
    )
    (quantiles,) = (
        predictions.join(broadcast(baselines_df), "lang")
        .agg(percentile_approx(excess_entropy, quantile_levels))
        .first()
    )
    return replace(
        identifier, usual_entropies=baselines, misfit_quantiles=tuple(quantiles)
    )
