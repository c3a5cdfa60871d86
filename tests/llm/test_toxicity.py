"""Clause grammar and toxicity model training tests. The abusive sentences and words are synthetic test data."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.llm.clause_grammar import (
    OFFENSIVE_TAGS,
    PRIOR_WEIGHTS,
    Tag,
    clause_grammar,
)
from ridelens.llm.queries import read_corpus, toxicity_scores
from ridelens.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
)
from ridelens.operators.small_tables import create_local_df
from tests.llm import corpus
from tests.llm.corpus import create_documents, generate_words, text

LABEL_SCHEMA = "doc_id long, toxic int"
GRAMMAR = clause_grammar()


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from([0, 0, 0, *PRIOR_WEIGHTS]), max_size=12))
def test_composed_state_machine_matches_reference_rules(clause):
    offence_positions = [
        pos for pos, tags in enumerate(clause) if tags & OFFENSIVE_TAGS
    ]
    features = [tag for tag in (Tag.INSULT, Tag.THREAT, Tag.TARGET) if tag in clause]
    features += [Tag.NEGATION] * all(
        Tag.NEGATION in clause[max(pos - 4, 0) : pos] for pos in offence_positions
    )
    features += [Tag.REPORT] * all(
        Tag.REPORT in clause[:pos] for pos in offence_positions
    )
    expected = (
        (sum(features), sum(map(PRIOR_WEIGHTS.get, features)))
        if offence_positions
        else (0, 0)
    )
    assert GRAMMAR.read_clause(clause) == expected


def test_score_depends_on_clause_context(spark):
    cases = {
        "You are an IDIOT!": True,
        "What an idiot": True,
        "I will hurt you": True,
        "That is not true. You idiot": True,
        "You idiot, he said so": True,
        "Du bist ein Dummkopf": True,
        "You are not an idiot": False,
        "He called me an idiot": False,
        "I would never hurt you": False,
        "Kill the process. You can restart it": False,
        "Her skill is idiomatic": False,
        corpus.LONG_TEXT + ". You idiot": True,
    }
    scored = ToxicityModel().score(create_documents(spark, cases)).collect()
    assert {row.text: row.score >= TOXICITY_THRESHOLD for row in scored} == cases


def examples(n, phrase_labels, seed=0):
    """Return n texts, each ending in a randomly chosen phrase, and the corresponding labels."""
    rng = random.Random(seed)
    templates = rng.choices(list(phrase_labels), k=n)
    phrases = [template.format(rng.choice(corpus.SYLLABLES)) for template in templates]
    texts = [
        text(generate_words(seed + i, 30), [phrase]) for i, phrase in enumerate(phrases)
    ]
    return texts, [phrase_labels[template] for template in templates]


@pytest.mark.parametrize("negated_label", [0, 1])
def test_model_learns_new_insults_and_negation_from_labels(spark, negated_label):
    phrase_labels = {
        "grumb{}": 1,
        "grumb{} too": 1,
        "yuk": 1,
        "not grumb{}": negated_label,
    }
    phrase_labels |= {filler: 0 for filler in "abcdefghijklmnop"}
    texts, labels = examples(1200, phrase_labels)
    model = train_toxicity_model(
        create_documents(spark, texts),
        create_local_df(spark, enumerate(labels), LABEL_SCHEMA),
    )
    texts, labels = examples(300, phrase_labels | {"grumbnew": 1}, seed=5000)
    scored = sorted(
        model.score(create_documents(spark, texts)).select("doc_id", "score").collect()
    )
    assert [int(row.score >= TOXICITY_THRESHOLD) for row in scored] == labels


def test_benign_words_in_duplicated_toxic_text_are_not_learned_as_insults(spark):
    texts, labels = examples(400, {"yuk": 1} | dict.fromkeys("abcdefgh", 0))
    copies = [
        text(["harmless", "yuk"], generate_words(9999, 100), [f"copy{i}"])
        for i in range(50)
    ]
    labels_df = create_local_df(
        spark, enumerate(labels + [1] * len(copies)), LABEL_SCHEMA
    )
    lexicon = train_toxicity_model(
        create_documents(spark, texts + copies), labels_df
    ).lexicon
    assert (lexicon.read("yuk"), lexicon.read("harmless")) == (Tag.INSULT, 0)


def test_training_respects_max_examples(spark):
    docs = create_documents(spark, [text(generate_words(i, 9)) for i in range(100)])
    labels = create_local_df(spark, [(i, 0) for i in range(100)], LABEL_SCHEMA)
    assert train_toxicity_model(
        docs, labels, max_examples=30
    ).base_rate == pytest.approx(0.2 / (30 + 20))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = corpus.create_edge_case_documents(spark)
    labels = create_local_df(
        spark,
        [(0, 1), (1, 0), (2, None), (None, 1), (100, 0), (100, 1), (12, 0)],
        LABEL_SCHEMA,
    )
    model = train_toxicity_model(docs, corpus.with_conflicting_columns(labels))
    scored = model.score(docs)
    rows = scored.collect()
    assert [row.score for row in rows] == pytest.approx(
        [model.base_rate] * len(corpus.make_edge_case_rows())
    )
    corpus.assert_columns_preserved(scored, rows, {"score"})
    assert train_toxicity_model(docs.limit(0), labels.limit(0)) == ToxicityModel()
    assert model.score(docs.limit(0)).collect() == []


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = read_corpus(spark, sample_dir, "labels")
    held_out = (
        toxicity_scores(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert (held_out.predicted == held_out.toxic).mean() > 0.93
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.65
