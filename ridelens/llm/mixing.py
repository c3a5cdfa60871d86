"""Mix sources to target weights by sampling whole documents to fill each source's token budget.

Each source is repeated for as many full epochs as fit its target. Filling the remainder is a subset-sum problem, solved
on the source's histogram of exact lengths, whose size depends on the maximum length rather than the document count.
The solution gives the number of documents to sample at each length, and a seeded hash selects them.
"""

from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from ridelens.llm.expressions import unwrap_rows, word_count, wrap_rows
from ridelens.llm.workers import ship_library
from ridelens.operators.joins import join_null_safe
from ridelens.operators.small_tables import collect_at_most, create_local_df
from ridelens.runtime import ScratchSpace, materialize

Source = str | None

MAX_SOURCES = 1_000_000

# Documents of each source and length are ranked within 2**10 hash buckets (stripes) to avoid skew on common lengths.
_STRIPE_BITS = 10

# Number of tokens reserved for the knapsack solver. The next value is tried if the budget cannot be met exactly.
_RESERVES = (1 << 12, 1 << 15, 1 << 18)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    size: Column | None = None,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document so that the budget is split by weight across ``source`` values.

    ``size`` is a document's length in tokens and defaults to its word count. ``budget`` defaults to the total corpus
    size. Adds ``size``, ``source_size``, the source's ``target``, the document's ``copies`` (at most ``max_epochs``)
    and ``taken`` (``copies * size``). Pass the result to ``repeat_documents`` to build the mixed dataset.

    Null is a valid source, and sources missing from ``weights`` are not sampled. A null text or size counts as 0.
    Duplicate rows and rows with a null id are treated as separate documents. Among rows with the same id, source and
    size, only the number sampled is deterministic. Otherwise the selection depends only on the ids and the seed.
    """
    size_expr = word_count() if size is None else coalesce(size.cast("long"), lit(0))
    sized_docs = wrap_rows(
        docs, source=col("source"), size=size_expr, draw=xxhash64(lit(seed), "doc_id")
    )
    bucketed_docs = sized_docs.withColumn(
        "stripe", shiftright("draw", 64 - _STRIPE_BITS)
    )

    with ScratchSpace(docs.sparkSession) as scratch:
        counts = scratch.write(
            bucketed_docs.groupBy("source", "size", "stripe").count()
        )
        source_plan = broadcast(_plan_sources(counts, weights, budget, max_epochs))
        quotas = materialize(
            _stripe_quotas(join_null_safe(counts, source_plan, ["source"]), seed),
            "quotas",
        )

    stripe_keys = ["source_number", "size", "stripe"]
    with_quotas = join_null_safe(bucketed_docs, source_plan, ["source"]).join(
        quotas, stripe_keys, "left"
    )
    is_sampled = row_number().over(
        Window.partitionBy(*stripe_keys).orderBy("draw")
    ) <= coalesce("quota", lit(0))
    with_copies = with_quotas.withColumn(
        "copies", col("epochs") + is_sampled.cast("int")
    )
    sampling_plan = with_copies.withColumn("taken", col("copies") * col("size"))
    return unwrap_rows(
        sampling_plan, "size", "source_size", "target", "copies", "taken"
    )


def repeat_documents(plan: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a zero-based ``copy`` index."""
    return plan.filter(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Split the budget by weight, capping each source at ``max_epochs`` times its size and redistributing the rest."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative.")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    # Sorting by size-to-weight ratio puts the sources that reach their cap first.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            Fraction(max_epochs * sizes[source]),
            remaining_budget * active_weights[source] / remaining_weight,
        )
        remaining_budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return how many documents of each length to select, up to its count, to get the total closest to the budget.

    Ties go to the lower total, and lengths earlier in the input are preferred.
    """
    # Reduce to a 0/1 knapsack by binary splitting: items of 1, 2, 4, ... documents can represent any count.
    items = []
    for index, count in enumerate(np.minimum(counts, 2 * budget // lengths).tolist()):
        items += [
            (index, min(1 << power, count + 1 - (1 << power)))
            for power in range(count.bit_length())
        ]

    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_item = np.zeros(len(reachable), np.int32)
    for item_id, (index, count) in enumerate(items):
        if reachable[budget]:
            break
        item_size = count * int(lengths[index])
        new_sums = (
            np.flatnonzero(reachable[:-item_size] & ~reachable[item_size:]) + item_size
        )
        reachable[new_sums] = True
        last_item[new_sums] = item_id

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        index, count = items[last_item[total]]
        selected[index] += count
        total -= count * lengths[index]
    return selected


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each length to select for the budget. ``lengths`` must be positive and ascending.

    The budget, minus a reserve, is allocated proportionally across lengths to preserve the source's length
    distribution. The knapsack solver then fills the remainder exactly if the remaining documents allow it.
    """
    order = np.random.default_rng(seed).permutation(len(lengths))
    for reserve in _RESERVES:
        selected = _allocate_proportionally(lengths, counts, max(budget - reserve, 0))
        selected[order] += bounded_knapsack(
            lengths[order], (counts - selected)[order], budget - int(selected @ lengths)
        )
        if selected @ lengths == budget or reserve >= budget:
            break
    return selected


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of documents at each length, carrying rounding remainders over to shorter lengths."""
    sampling_rate = Fraction(budget, int(lengths @ counts))
    available_budget = Fraction(0)
    selected = np.zeros_like(counts)
    for index in reversed(range(len(lengths))):
        length = int(lengths[index])
        count = int(counts[index])
        available_budget += sampling_rate * length * count
        selected[index] = n_selected = min(count, available_budget // length)
        available_budget -= n_selected * length
    return selected


def _plan_sources(
    counts: DataFrame,
    weights: Mapping[Source, float],
    budget: int | None,
    max_epochs: int,
) -> DataFrame:
    """Return one row per source, with its target split into full ``epochs`` and a ``remainder``."""
    totals = counts.groupBy("source").agg(F.sum(col("size") * col("count")))
    sizes = dict(collect_at_most(totals, MAX_SOURCES, "sources"))
    targets = allocate_budget(
        sizes, weights, sum(sizes.values()) if budget is None else budget, max_epochs
    )
    rows = [
        (
            source,
            source_number,
            size,
            float(targets[source]),
            *divmod(round(targets[source]), max(size, 1)),
        )
        for source_number, (source, size) in enumerate(sizes.items())
    ]
    schema = "source string, source_number int, source_size long, target double, epochs int, remainder long"
    return create_local_df(counts.sparkSession, rows, schema)


def _stripe_quotas(counts: DataFrame, seed: int) -> DataFrame:
    """Compute per-length sample counts for each source's remainder and allocate them to stripes in ascending order."""
    ship_library(counts.sparkSession)
    eligible = counts.filter((col("size") > 0) & (col("remainder") > 0))
    histogram = eligible.groupBy("source_number", "remainder", "size").agg(
        F.sum("count").alias("count")
    )
    sample_counts = histogram.groupBy("source_number").applyInArrow(
        lambda source_histogram: _solve_source(source_histogram, seed),
        "source_number int, size long, wanted long",
    )
    join_keys = ["source_number", "size"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*join_keys).orderBy("stripe")
    ) - col("count")
    quota = (col("wanted") - preceding_count).alias("quota")
    return (
        eligible.join(sample_counts, join_keys)
        .select(*join_keys, "stripe", quota)
        .filter(col("quota") > 0)
    )


def _solve_source(histogram: pa.Table, seed: int) -> pa.Table:
    ordered = histogram.sort_by("size")
    sample_counts = fit_budget(
        ordered["size"].to_numpy(),
        ordered["count"].to_numpy(),
        ordered["remainder"][0].as_py(),
        seed,
    )
    return ordered.select(["source_number", "size"]).append_column(
        "wanted", pa.array(sample_counts)
    )
