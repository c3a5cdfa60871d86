"""Tests for running a corpus job from the command line."""

from ridelens.llm.__main__ import main
from ridelens.llm.queries import read_corpus
from ridelens.sources.results import get_latest_results


def test_job_publishes_complete_result(spark, sample_dir, tmp_path):
    main(["document_fingerprints", "--input", sample_dir, "--output", str(tmp_path)])
    published = get_latest_results(spark, str(tmp_path)).read("document_fingerprints")
    assert published.columns == ["doc_id", "fingerprint"]
    assert published.count() == read_corpus(spark, sample_dir).count()
