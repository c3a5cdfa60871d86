"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ridelens.operators.small_tables import create_local_df

SYLLABLES = "ba ko mi tu ren sol va dre pin lo ast ek um fi zor nel".split()

# Column names that the operators use themselves, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *"row record id size key draw stripe range rank score spans version cut fit shape label group".split(),
    *(
        "KEPT",
        "fingerprint",
        "verdict",
        "copies",
        "slot",
        "lang_pred",
        "ids",
        "a.b",
        "back`tick",
        "_salt",
    ),
)


def generate_words(
    seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate synthetic words. Sequences from different seeds share almost no 5-word shingles."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    ]


def text(*parts: Iterable[str]) -> str:
    """Join the words of all parts with spaces."""
    return " ".join(word for part in parts for word in part)


LONG_TEXT = text(generate_words(999, 120_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO\tthree\nfour",
    "12 345 !!! ###",
    "no\u00a0break\u2003here é É ß 中文字 🚕🚕 \U00010400x \x00 \u0085",
    "x" * 50_000,
    "same " * 3000,
    "a line\n\na line\r\na line\n \n \nlast",
    text(generate_words(998, 80)),
    text(generate_words(998, 80)),
    LONG_TEXT,
]


def split_words(body: str | None) -> list[str]:
    """Split a text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", body or "")


def shingles(body: str | None, width: int = 5) -> list[tuple[bytes, ...]]:
    """Return the word shingles of a text in order, lowercasing ASCII letters only."""
    tokens = [word.encode().lower() for word in split_words(body)]
    return (
        [tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))]
        if tokens
        else []
    )


def create_documents(
    spark: SparkSession, texts: Iterable[str | None], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of the texts with sequential ids starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(n_partitions, "doc_id")


def make_edge_case_rows() -> (
    list[tuple[int | None, str | None, str | None, str | None]]
):
    """Build (id, text, language, source) rows with nulls in every column, extreme ids and three identical rows."""
    rows = [
        (i, body, [None, "xx", "yy"][i % 3], [None, "web"][i % 2])
        for i, body in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate = (100, text(generate_words(997, 70)), "xx", "web")
    boundary_rows = [
        (doc_id, text(generate_words(996 - k, 60)), "xx", "web")
        for k, doc_id in enumerate((-(2**63), 2**63 - 1))
    ]
    return [
        *rows,
        *[duplicate] * 3,
        *boundary_rows,
        (None, text(generate_words(990, 60)), "xx", "web"),
        (None, None, None, None),
    ]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from ``make_edge_case_rows``, with every conflicting column set to ``"mine"``."""
    df = create_local_df(
        spark,
        make_edge_case_rows(),
        "doc_id long, text string, lang string, source string",
    ).repartition(3)
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal ``"mine"`` for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(
    result: DataFrame, rows: Sequence, replaced_columns: Iterable[str]
) -> None:
    """Assert that each conflicting column appears once and is overwritten only if in ``replaced_columns``."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    for name in CONFLICTING_COLUMNS:
        if name.lower() in replaced_columns:
            assert all(row[name.lower()] != "mine" for row in rows)
        else:
            assert {row[name] for row in rows} == {"mine"}


def assert_no_python_udfs(plan: str) -> None:
    """Assert that a physical plan contains only built-in operators."""
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
