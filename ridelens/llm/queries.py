"""Queries that run each corpus operator with its production settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    split,
    when,
)

from ridelens.llm.expressions import text_or_empty, word_count
from ridelens.llm.fingerprints import fingerprint_documents
from ridelens.llm.language import train_language_identifier
from ridelens.llm.mixing import MAX_SOURCES, Source, mix_sources
from ridelens.llm.near_duplicates import near_duplicate_groups
from ridelens.llm.packing import pack_documents
from ridelens.llm.passages import remove_repeated_passages
from ridelens.llm.quality import COUNTS, check_quality
from ridelens.llm.sharding import shard_documents
from ridelens.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from ridelens.llm.urls import UrlRule, filter_urls, url_parts
from ridelens.operators.small_tables import collect_at_most
from ridelens.runtime import materialize

SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 8
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Keywords for gambling, adult, pharmacy, advertising and spam sites. A page is labelled bad if its hostname has one.
BAD_HOST_WORDS = "ads adult bet bets betting casino pharmacy pills poker porn slots spam viagra xxx".split()


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_weights(docs: DataFrame) -> dict[Source, int]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    sources = [
        row.source
        for row in collect_at_most(
            docs.select("source").distinct(), MAX_SOURCES, "sources"
        )
    ]
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)),
            cycle(SOURCE_WEIGHTS),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, including repeats, for a mix the size of the corpus."""
    docs = read_corpus(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    mixed = mix_sources(sizes, source_weights(sizes), col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using models trained with a 20% holdout."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "text", "lang"
    )
    identifier = train_language_identifier(docs.filter(~col("held_out")))
    return identifier.identify(docs.drop("lang")).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood of being toxic, using a grammar model trained with 25% of labels held out."""
    held_out = _fold(4) == 2
    docs = read_corpus(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    scored = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails the baseline length or repetition check, and its rule results."""
    checked = check_quality(read_corpus(spark, data_dir).select("doc_id", "text"))
    base_failed = (col("n_words") < 50) | (
        100 * col("n_repeat_words") > 50 * col("n_words")
    )
    return checked.select(
        "doc_id",
        *COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(read_corpus(spark, data_dir)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's retained document."""
    return near_duplicate_groups(read_corpus(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, returning the text and the removed spans."""
    return remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance documents across shards by byte size and return each document's shard, slot and text checksum."""
    sharded = shard_documents(
        read_corpus(spark, data_dir).select("doc_id", "text"), N_SHARDS
    )
    return sharded.select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its path template.

    The pages are unlabelled, so the templates are trained on the rule decisions and on ``BAD_HOST_WORDS``.
    """
    host, _ = url_parts("url")
    is_bad_host = when(
        arrays_overlap(split(host, "[^a-z]+"), lit(BAD_HOST_WORDS)), True
    )
    classified = filter_urls(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"),
        URL_RULES,
        is_bad_host,
    )
    return classified.drop("url")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Order MinHash fingerprint of each document."""
    return fingerprint_documents(read_corpus(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
