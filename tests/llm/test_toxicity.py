import numpy as np

from tests.llm.corpora import EDGE_CASE_TEXTS, RandomTextGenerator, documents
from tests.support.tables import collect_rows, read_parquet_rows
from yearwise.llm import queries, toxicity
from yearwise.llm.logistic import SparseFeatures, fit_logistic
from yearwise.llm.toxicity import (
    CategoryModel,
    TrainingConfig,
    score_categories,
    train_chain,
)

LABELS_SCHEMA = "doc_id long, insult int, toxic int"


def test_classifies_held_out_and_edge_case_texts(spark):
    generator = RandomTextGenerator(6)
    # The offensive words are made up for the test.
    insults = ["zorblax", "quuxer", "Vrump"]
    threats = ["xyzzy", "wyrt"]
    texts, labels = [], []
    for doc_id in range(900):
        is_insult = doc_id % 5 == 0
        is_threat = doc_id % 7 == 0
        toxic_words = [generator.choice(insults)] * is_insult + [
            generator.choice(threats)
        ] * is_threat
        texts.append(
            ", ".join([generator.text(generator.randint(5, 60), "abcd"), *toxic_words])
        )
        labels.append(
            (
                doc_id,
                None if doc_id % 11 == 0 else int(is_insult),
                int(is_insult or is_threat),
            )
        )
    labels_df = spark.createDataFrame(
        [*labels[:600], labels[1], (None, 1, 1), (5000, 1, 1)], LABELS_SCHEMA
    )
    chain = train_chain(
        documents(spark, texts),
        labels_df,
        ["insult", "toxic"],
        TrainingConfig(max_examples=150, iterations=25),
    )
    assert {"zorblax", "quuxer", "vrump"} <= chain["insult"].terms.keys()

    edge_case_rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, generator.text(50_000, "abcd")]
    ]
    scored_rows = score_categories(
        documents(spark, [*list(enumerate(texts))[600:], *edge_case_rows]), chain
    ).collect()
    assert len(scored_rows) == 300 + len(edge_case_rows)
    for row in scored_rows:
        assert (row.toxic_probability >= 0.5) == (
            row.doc_id is not None and labels[row.doc_id][2] == 1
        )
        assert (row.insult_probability >= 0.5) == (
            row.doc_id is not None and row.doc_id % 5 == 0
        )


def test_chained_model_uses_previous_probability_as_feature(spark):
    chain = {
        "insult": CategoryModel({"zorblax": 8.0}, {}, -4.0),
        "toxic": CategoryModel({}, {"_probability_0": 6.0}, -3.0),
    }
    row = score_categories(documents(spark, ["ZORBLAX! zorblax"]), chain).first()
    # The word occurs twice among five terms, two of which are stems.
    insult_prob = 1 / (1 + np.exp(4 - 8 * 2 * 1000 / 1005))
    assert np.allclose(
        [row.insult_probability, row.toxic_probability],
        [insult_prob, 1 / (1 + np.exp(3 - 6 * insult_prob))],
    )


def test_chained_models_train_on_out_of_fold_probabilities(spark, monkeypatch):
    upstream_probs = []

    def fake_fit(terms, rates, inputs, labels, training):
        upstream_probs.extend(inputs.get("_probability_0", ()))
        return CategoryModel({}, {}, float(np.sum(labels == 1))), np.where(
            labels == 1, 0.9, 0.1
        )

    monkeypatch.setattr(toxicity, "_fit_link", fake_fit)
    docs_df = documents(spark, [f"word{n % 20}" for n in range(40)])
    chain = train_chain(
        docs_df,
        spark.createDataFrame([(n, 1, 1) for n in range(40)], LABELS_SCHEMA),
        ["insult", "toxic"],
    )
    # The final model is fit on all 20 deduplicated texts; only out-of-fold probabilities are passed downstream.
    assert chain["insult"].intercept == 20
    assert upstream_probs == [0.1] * 20 * (TrainingConfig().folds + 1)


def test_fit_logistic_converges_to_zero_regularized_gradient():
    rng = np.random.default_rng(3)
    dense = rng.poisson(0.2, (500, 30)) * rng.lognormal(0, 1, 30)
    labels = dense[:, :3].sum(axis=1) + rng.normal(size=500) > 1
    sample_weights = rng.integers(0, 3, 500)
    features = SparseFeatures(*dense.nonzero(), dense[dense != 0], *dense.shape)
    coefficients, intercept = fit_logistic(features, labels, sample_weights, 0.05, 30)
    residuals = sample_weights * (
        1 / (1 + np.exp(-dense @ coefficients - intercept)) - labels
    )
    assert np.allclose(
        [*(residuals @ dense + 0.05 * coefficients), residuals.sum()], 0, atol=1e-3
    )


def test_empty_or_single_class_training_set_predicts_constant_class(spark):
    docs_df = documents(spark, ["a", None])
    empty_df = documents(spark, [])
    labels_df = spark.createDataFrame([(0, 1, 0), (1, 1, None)], LABELS_SCHEMA)
    single_class_rows = score_categories(
        docs_df, train_chain(docs_df, labels_df, ["insult", "toxic"])
    ).collect()
    assert all(
        row.insult_probability > 0.99 and row.toxic_probability < 0.01
        for row in single_class_rows
    )
    untrained_chain = train_chain(empty_df, labels_df, ["toxic"])
    assert all(
        row.toxic_probability < 0.01
        for row in score_categories(docs_df, untrained_chain).collect()
    )
    assert score_categories(empty_df, untrained_chain).collect() == []


def test_held_out_accuracy_on_larger_sample(spark, sample_dir, tmp_path):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")
    train_labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet").where(
        "doc_id % 3 != 0"
    )
    train_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    predictions = {
        row["doc_id"]: row["toxic"]
        for row in collect_rows(queries.toxicity(spark, str(tmp_path)))
    }
    held_out = [
        label
        for label in read_parquet_rows(large_sample_dir, "labels")
        if label["doc_id"] % 3 == 0
    ]
    # With only about 300 toxic examples, a few words from the rarer languages are out of vocabulary.
    assert (
        np.mean([predictions[label["doc_id"]] for label in held_out if label["toxic"]])
        >= 0.9
    )
    assert (
        np.mean(
            [predictions[label["doc_id"]] for label in held_out if not label["toxic"]]
        )
        <= 0.01
    )
