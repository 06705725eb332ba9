"""Tests for the toxicity classifier chain, using held-out labels and synthetic abusive text."""

import numpy as np

from folioflow.llm.classifier_chain import (
    ClassifierChain,
    SparseFeatureMatrix,
    TrainingConfig,
)
from folioflow.llm.tables import SCHEMAS, read_corpus_table
from folioflow.llm.toxicity import (
    CATEGORY_SEEDS,
    ToxicityModel,
    sample_labelled_documents,
    with_seeded_categories,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.build import create_df
from tests.support.compare import collect_rows


def make_feature_rows(features):
    return SparseFeatureMatrix.of([np.array(indices, np.int32) for indices in features])


def fit_seeded_model(docs, labels_df):
    training_df = with_seeded_categories(
        sample_labelled_documents(docs, labels_df, ["toxic"])
    )
    return ToxicityModel.fit(training_df, [*CATEGORY_SEEDS, "toxic"])


def test_downstream_classifier_learns_from_upstream_predictions():
    # Feature 2 never has a second label, so that prediction must rely on the first classifier.
    cases = [([1], 1, 1), ([2], 1, np.nan), ([3], 0, 0)] * 50
    labels = np.array([case[1:] for case in cases], float)
    chain = ClassifierChain.fit(
        make_feature_rows(case[0] for case in cases), labels, np.ones(len(cases))
    )
    unlabelled_score, negative_score = chain.predict(make_feature_rows([[2], [3]]))[
        :, 1
    ]
    assert unlabelled_score > 10 * negative_score


def test_overfitted_upstream_classifier_gets_low_weight():
    random_labels = np.random.default_rng(0).integers(2, size=200).astype(float)
    features = make_feature_rows([i] for i in range(200))
    chain = ClassifierChain.fit(
        features,
        np.column_stack([random_labels, random_labels]),
        np.ones(200),
        TrainingConfig(min_evidence=0),
    )
    assert ((chain.predict(features)[:, 0] > 0.5) == random_labels).all()
    assert chain.links[1].earlier_weights[0] <= 0.1


def test_training_sample_is_bounded_and_weighted(spark):
    docs = documents((doc_id, f"text {doc_id}") for doc_id in [*range(110), 0, 105])
    labels_df = create_df(
        SCHEMAS["labels"], [(doc_id, None, int(doc_id < 10)) for doc_id in range(500)]
    )
    sample_df = sample_labelled_documents(docs, labels_df, ["toxic"], sample_rows=40)
    assert sorted(collect_rows(sample_df.groupBy("toxic", "weight").count())) == [
        (0, 5, 20),
        (1, 1, 10),
    ]


def test_predicts_categories_and_handles_edge_cases(spark):
    suffixes = [
        "",
        " you IDIOTS!",
        "",
        " how idiotic",
        "",
        " vermin",
        "",
        " I will hurt them",
    ]
    training_rows = [
        (doc_id, generate_text(doc_id) + suffixes[doc_id % 8]) for doc_id in range(240)
    ]
    labels = [(doc_id, None, doc_id % 2) for doc_id, _ in training_rows]
    labels += [(1, None, 0), (None, None, 1), (9_000, None, None)]
    test_rows = [
        (-1, "Such an idiot."),
        (-2, generate_text("book", 100_000) + " vermin"),
        *make_edge_case_rows(),
    ]
    model = fit_seeded_model(
        documents([*training_rows, *test_rows]),
        with_conflicting_columns(create_df(SCHEMAS["labels"], labels)),
    )
    predictions = model.score(documents(test_rows)).collect()
    assert len(predictions) == len(test_rows)
    flagged = {row.doc_id: row.categories for row in predictions if row.is_toxic}
    assert flagged == {-1: "insult,toxic", -2: "degradation,toxic"}
    assert [
        row.score for row in predictions if row.doc_id in (9_000, 9_001, 9_002)
    ] == [0, 0, 0]


def test_flags_nothing_without_training_labels(spark):
    docs = documents([(1, "you idiot")])
    predictions_df = fit_seeded_model(docs, create_df(SCHEMAS["labels"], [])).score(
        docs
    )
    assert collect_rows(predictions_df.select("is_toxic", "score", "categories")) == [
        (False, 0, "")
    ]


def test_accuracy_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out_df = labels_df.where("doc_id % 4 = 1")
    model = fit_seeded_model(docs, labels_df.subtract(held_out_df))
    predictions_df = model.score(docs.join(held_out_df, "doc_id", "left_semi")).join(
        held_out_df, "doc_id"
    )
    positive_rates_df = (
        predictions_df.selectExpr("toxic", "int(is_toxic)")
        .groupBy("toxic")
        .avg("is_toxic")
    )
    positive_rates = dict(collect_rows(positive_rates_df))
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.01
