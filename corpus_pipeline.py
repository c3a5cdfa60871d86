"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. ``run_pipeline`` materializes
each stage's output to shared storage and passes the materialized copy to the next stage, so losing an executor
requires recomputing at most part of one stage.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from ridelens.llm.expressions import unwrap_rows, word_count, wrap_rows
from ridelens.llm.mixing import mix_sources, repeat_documents
from ridelens.llm.near_duplicates import drop_near_duplicates
from ridelens.llm.packing import assemble_sequences, pack_documents
from ridelens.llm.passages import remove_repeated_passages
from ridelens.llm.queries import read_corpus, source_weights
from ridelens.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from ridelens.runtime import ScratchSpace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic documents using a grammar model trained on ``labels``. Null and empty texts are kept."""
    model = train_toxicity_model(docs, read_corpus(spark, data_dir, "labels"))
    scored_df = model.score(wrap_rows(docs, text=col("text")))
    return unwrap_rows(
        scored_df.filter((col("score") < TOXICITY_THRESHOLD) | (size("matches") == 0))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop duplicate rows and near duplicates, keeping the lowest ID per cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified texts. All other rows, including null and empty texts, are unchanged.
    """
    deduped_df = remove_repeated_passages(
        wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))
    )
    is_modified = col("removed_words") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_modified, length("text")).otherwise(col("row.n_chars"))
        )
    return unwrap_rows(
        deduped_df.filter(~is_modified | (col("text") != "")).withColumn("row", row)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents so that each source's share of words matches its target weight.

    Each document appears up to three times and keeps its ID. The mixture is the same size as the input. A null source
    is treated as a separate source, and a null text counts as zero words.
    """
    wrapped_df = wrap_rows(docs, doc_id=col("doc_id"), source=col("source"))
    return unwrap_rows(
        repeat_documents(
            mix_sources(wrapped_df, source_weights(docs), word_count("row.text"))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates, and pack the chunks into sequences. A null text yields only EOS."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed chunks."""
    docs = read_corpus(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        materialized_dfs = []
        for _, stage in STAGES:
            docs = scratch.write(stage(spark, docs, data_dir))
            scratch.release(*materialized_dfs)
            materialized_dfs = [docs]
        return scratch.retain(docs)


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "input", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    assemble_sequences(run_pipeline(spark, args.input)).write.parquet(args.output)


if __name__ == "__main__":
    main()
