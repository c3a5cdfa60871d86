"""Quality rules: a table of thresholds on text ratios, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from ridelens.llm.expressions import (
    WORD,
    let,
    text_or_empty,
    with_struct_fields,
    split_words,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The most frequent function words of English, German, French and Spanish, one language to a line.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Each measure that a threshold can name, as the count to divide and the count to divide it by.
METRICS = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """The range, ends included, in which a measure of a good text lies."""

    measure: str
    lowest: float = float("-inf")
    highest: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise ValueError(
                f"Unknown measure {self.measure!r}; choose from {', '.join(METRICS)}."
            )

    def is_broken(self, counts: Column) -> Column:
        """Whether a text with these counts is outside the range; null if the measure would divide by zero."""
        numerator, denominator = METRICS[self.measure]
        value = (
            counts[numerator]
            if denominator is None
            else try_divide(counts[numerator], counts[denominator])
        )
        return ~value.between(self.lowest, self.highest)


THRESHOLDS = (
    Threshold("n_words", lowest=50),
    Threshold("mean_word_length", lowest=3, highest=12),
    Threshold("symbols_per_word", highest=0.1),
    Threshold("exclamations_per_word", highest=0.2),
    Threshold("stop_word_share", lowest=0.05),
    Threshold("repeat_word_share", highest=0.5),
    Threshold("dup_line_share", highest=0.5),
    Threshold("words_per_line", lowest=3),
)


def check_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Measure every whole text and hold it against the thresholds. Nothing is shuffled and no Python runs.

    Adds these columns:

    - ``n_words``, and ``word_chars``: the code points in them;
    - ``n_symbols``: characters among ``#*$%&|<>``, and ``n_exclamations``;
    - ``n_stop_words``: words that are in ``stop_words`` exactly as written;
    - ``n_lines``: lines with a word, and ``n_dup_lines``: those equal to an earlier line;
    - ``n_repeat_words``: words inside a three-word window that the text holds twice or more;
    - ``failed_rules``: the measures that are out of range, and ``kept``: whether there is none.

    A null or empty text has all counts 0 and no ratios, so only a threshold on ``n_words`` can reject it. Each row
    is judged alone, repeated or not, and the work on a text of n words is proportional to n log n.
    """

    def verdict(counts: Column) -> Column:
        broken = [
            when(threshold.is_broken(counts), threshold.measure)
            for threshold in thresholds
        ]
        failed = array_compact(array(*broken).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return with_struct_fields(
        docs, let(_compute_text_counts(text_or_empty(), stop_words), verdict)
    )


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def of(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length(text) - length(regexp_replace(text, "[#*$%&|<>]", "")),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(sorted(stop_words)))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        split_words(text),
        lambda words: let(worded_lines, lambda lines: of(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort the three-word windows so that equal ones are neighbours, and count the places that those cover."""

    def window(start: Column) -> Column:
        phrase = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(phrase.cast("binary").alias("phrase"), start.alias("start"))

    def covered(windows: Column) -> Column:
        def places(i: Column) -> Column:
            return array(
                *(
                    windows[twin]["start"] + step
                    for twin in (i - 1, i)
                    for step in range(3)
                )
            )

        later = sequence(lit(1), size(windows) - 1)
        repeats = F.filter(
            later, lambda i: windows[i]["phrase"] == windows[i - 1]["phrase"]
        )
        return size(array_distinct(flatten(transform(repeats, places))))

    return let(
        sort_array(transform(sequence(lit(0), size(words) - 3), window)), covered
    )
