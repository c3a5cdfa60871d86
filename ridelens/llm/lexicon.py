"""Lexicon for the clause grammar, and feature selection that learns additional insults from labelled documents."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from ridelens.llm.clause_grammar import CUE_WORDS, OFFENSIVE_TAGS, Tag
from ridelens.llm.expressions import let, text_or_empty
from ridelens.operators.small_tables import create_local_df

# A term is either a word or a stem such as "idiot*", which matches any longer word with that prefix.
STEM_LENGTHS = (4, 5, 7)

MAX_LEARNED_TERMS = 10_000

# A term qualifies as an insult only if at least this fraction of the labelled documents containing it are toxic.
_MIN_PRECISION = 0.5

# Expected number of terms, across the whole vocabulary, that pass the significance threshold by chance.
_EXPECTED_FALSE_POSITIVES = 0.1

_REDUNDANT_STEM_RATIO = 0.8


@dataclass(frozen=True)
class Lexicon:
    """Mapping from lower-case terms to ``Tag`` bitmasks."""

    marks: Mapping[str, int]

    @classmethod
    def with_insults(cls, insults: Iterable[str] = ()) -> Self:
        """Build a lexicon from the grammar's cue words and the given insults."""
        term_tags = dict.fromkeys(insults, int(Tag.INSULT))
        for tag, words in CUE_WORDS.items():
            term_tags |= {
                word: term_tags.get(word, 0) | int(tag) for word in words.split()
            }
        return cls(term_tags)

    def read(self, word: str) -> int:
        """Return the combined tag bitmask of a lower-case word and its stems."""
        tags = self.marks.get(word, 0)
        for stem in _extract_stems(word):
            tags |= self.marks.get(stem, 0)
        return tags

    def may_offend(self, text: str) -> bool:
        """Check whether a word in the lower-case text starts with an offensive term. If not, no clause can match."""
        starts = (end + 1 - length for end, length in self._offences.iter(text))
        return any(start == 0 or not text[start - 1].isalpha() for start in starts)

    @cached_property
    def _offences(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term, tags in self.marks.items():
            if tags & OFFENSIVE_TAGS:
                automaton.add_word(term.removesuffix("*"))
        automaton.make_automaton()
        return automaton


def learn_insults(examples: DataFrame) -> list[str]:
    """Select terms that predict toxicity from a bounded DataFrame of ``example`` ids, ``text`` and ``toxic`` labels.

    A term is significant if it is more frequent in toxic examples than chance allows, after correcting for multiple
    comparisons. With few labels, some toxic examples contain no significant term. Other candidate terms are then added
    greedily, as long as each covers at least three of the uncovered examples.
    """
    n_examples, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
    if not 0 < n_toxic < n_examples:
        return []
    occurrences = examples.select(
        "example", "toxic", explode(_extract_terms("text")).alias("term")
    )
    term_counts = occurrences.groupBy("term").agg(
        count("*").alias("n"), count_if("toxic").alias("n_toxic")
    )
    precise_terms = term_counts.filter(
        (col("n_toxic") >= 2) & (col("n_toxic") >= _MIN_PRECISION * col("n"))
    )
    scored_terms = precise_terms.select(
        "term", _log_likelihood_ratio(n_toxic / n_examples).alias("evidence")
    )
    top_scores = dict(
        scored_terms.orderBy(desc("evidence"), "term")
        .limit(MAX_LEARNED_TERMS)
        .collect()
    )

    # Each example adds up to about 100 new terms. A rough vocabulary size is enough because only its log is used.
    threshold = math.log(100 * n_examples / _EXPECTED_FALSE_POSITIVES)
    scores = _drop_redundant_stems(top_scores, threshold)
    significant_terms = [term for term, score in scores.items() if score >= threshold]
    rows = [(term, score >= threshold) for term, score in scores.items()]
    candidates = broadcast(
        create_local_df(examples.sparkSession, rows, "term string, is_proven boolean")
    )
    by_example = occurrences.filter("toxic").join(candidates, "term").groupBy("example")
    coverage = by_example.agg(
        collect_list("term").alias("terms"), bool_or("is_proven").alias("is_explained")
    )
    uncovered_examples = [
        row.terms for row in coverage.filter(~col("is_explained")).collect()
    ]
    return sorted(significant_terms + _greedy_set_cover(uncovered_examples, scores))


def _extract_stems(word: str) -> list[str]:
    return [f"{word[:length]}*" for length in STEM_LENGTHS if len(word) > length]


def _extract_terms(text_col: str) -> Column:
    def append_stems(words: Column) -> Column:
        def build_stems(length: int) -> Column:
            long_words = F.filter(words, lambda word: F.length(word) > length)
            return array_distinct(
                transform(
                    long_words, lambda word: concat(word.substr(1, length), lit("*"))
                )
            )

        return concat(words, *map(build_stems, STEM_LENGTHS))

    return let(
        array_distinct(
            regexp_extract_all(lower(text_or_empty(text_col)), lit(r"\p{L}+"), 0)
        ),
        append_stems,
    )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Compute the log-likelihood ratio of a term's toxic rate against the base rate, or 0 if it is not higher."""
    n, n_toxic = col("n"), col("n_toxic")
    toxic_llr = n_toxic * log(n_toxic / n / base_rate)
    clean_llr = coalesce(
        (n - n_toxic) * log((n - n_toxic) / n / (1 - base_rate)), lit(0.0)
    )
    return when(toxic_llr > 0, toxic_llr + clean_llr).otherwise(0.0)


def _drop_redundant_stems(
    scores: Mapping[str, float], threshold: float
) -> dict[str, float]:
    """Drop stems whose score comes almost entirely from one significant word, as they may not generalise to others."""
    redundant_stems = {
        stem
        for word, score in scores.items()
        if score >= threshold and not word.endswith("*")
        for stem in _extract_stems(word)
        if score >= _REDUNDANT_STEM_RATIO * scores.get(stem, 0)
    }
    return {
        term: score for term, score in scores.items() if term not in redundant_stems
    }


def _greedy_set_cover(
    examples: list[list[str]], scores: Mapping[str, float]
) -> list[str]:
    """Select terms by greedy set cover, breaking ties by highest score and then shortest term."""
    inverted_index: dict[str, set[int]] = {}
    for example_id, terms in enumerate(examples):
        for term in terms:
            inverted_index.setdefault(term, set()).add(example_id)
    selected = []
    while inverted_index := {
        term: ids for term, ids in inverted_index.items() if len(ids) >= 3
    }:
        selected.append(
            min(
                inverted_index,
                key=lambda term: (
                    -len(inverted_index[term]),
                    -scores[term],
                    len(term),
                    term,
                ),
            )
        )
        covered_ids = inverted_index[selected[-1]]
        inverted_index = {
            term: ids - covered_ids for term, ids in inverted_index.items()
        }
    return selected
