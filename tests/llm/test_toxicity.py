import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
)
from tillwise.llm import toxicity

# The abusive words in this module are synthetic placeholders.
CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def example(doc_id):
    rng = random.Random(doc_id)
    is_insult = rng.random() < 0.1
    is_threat = rng.random() < 0.1
    words = generate_text(doc_id, rng.randint(30, 200)).split()
    for stem in ["Zorb"] * 3 * is_insult + ["quäxx"] * 3 * is_threat:
        words.insert(rng.randrange(len(words)), f"{stem}{rng.choice(words)}!")
    return (doc_id, " ".join(words)), (
        doc_id,
        *map(int, (is_insult, is_threat, is_insult or is_threat)),
    )


def tables(spark, doc_ids):
    doc_rows, label_rows = zip(*map(example, doc_ids), strict=True)
    return create_documents_df(spark, doc_rows), spark.createDataFrame(
        label_rows, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def chain(spark):
    return toxicity.train(*tables(spark, range(600)), CATEGORIES)


def test_predicts_each_category_accurately_on_held_out_documents(spark, chain):
    docs, labels = tables(spark, range(1000, 1400))
    scored_df = toxicity.score(docs, chain)
    assert "Exchange" not in get_physical_plan(scored_df)
    predicted = (
        np.array([row.probabilities for row in sorted(scored_df.collect())]) > 0.5
    )
    assert (
        (predicted == np.array(sorted(labels.collect()))[:, 1:]).mean(axis=0) > 0.98
    ).all()
    assert (chain.links["toxic"].earlier > 0.5).all()


def test_downstream_classifiers_train_on_out_of_fold_probabilities(spark, monkeypatch):
    fit_calls, original_fit = [], toxicity._fit

    def record_fit(counts, n_terms, upstream_probs, target):
        fit_calls.append(
            (
                counts,
                upstream_probs,
                target,
                original_fit(counts, n_terms, upstream_probs, target),
            )
        )
        return fit_calls[-1][-1]

    monkeypatch.setattr(toxicity, "_fit", record_fit)
    toxicity.train(
        *tables(spark, range(300)), ["insult", "toxic"], max_examples=200, n_folds=2
    )
    _, *folds, (_, out_of_fold_probs, _, _) = fit_calls
    assert out_of_fold_probs.shape == (200, 1) and len(folds) == 2
    for counts, upstream_probs, target, classifier in folds:
        held_out = np.isnan(target)
        expected = toxicity.sigmoid(classifier.log_odds(counts, upstream_probs))
        assert (
            held_out.sum() == 100
            and (out_of_fold_probs[held_out, 0] == expected[held_out]).all()
        )


def test_handles_edge_case_documents(spark, chain):
    toxic_text = "ZORBest zorbling zorbo quäxxa"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, toxic_text),
        (8, toxic_text),
        (8, toxic_text),
    ]
    rows += [(9, f"{generate_text(9, 20_000)} {f'{toxic_text} ' * 200}")]
    scored_rows = toxicity.score(create_documents_df(spark, rows), chain).collect()
    assert [row.doc_id for row in scored_rows if row.toxic] == [None, 8, 8, 9]
    assert len(scored_rows) == len(rows)
    assert toxicity.score(create_documents_df(spark, []), chain).collect() == []


def test_duplicate_null_and_unmatched_labels_do_not_affect_training(spark, chain):
    docs, labels = tables(spark, range(600))
    noise_rows = [(None, 1, 1, 1), (5000, 1, 1, 1), (1, None, None, None), (2, 0, 0, 0)]
    noisy_labels = labels.union(labels).union(
        spark.createDataFrame(noise_rows, LABELS_SCHEMA)
    )
    retrained_chain = toxicity.train(
        docs.union(docs).repartition(3), noisy_labels, CATEGORIES
    )
    assert retrained_chain.links["toxic"].rate == pytest.approx(
        chain.links["toxic"].rate
    )


@pytest.mark.parametrize("labels", [[], [(1, None, 0, 0), (2, None, 0, None)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs = create_documents_df(spark, [(1, "zorb"), (2, None)])
    model = toxicity.train(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), CATEGORIES
    )
    assert [row.toxic for row in toxicity.score(docs, model).collect()] == [
        False,
        False,
    ]


def test_held_out_precision_and_recall_on_sample_corpus(spark, sample):
    docs, labels = (
        spark.read.parquet(f"{sample('sf0.1')}/{table}.parquet")
        for table in ("documents", "labels")
    )
    model = toxicity.train(docs, labels.filter("doc_id % 4 > 0"), ["toxic"])
    ground_truth_df = labels.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    predictions_df = (
        toxicity.score(docs, model)
        .join(ground_truth_df, "doc_id")
        .select("toxic", "truth")
    )
    predicted, actual = np.array(predictions_df.collect()).T
    assert predicted[actual].mean() > 0.9 and actual[predicted].mean() > 0.95
