import zlib

import numpy as np
import pytest

from tests.llm.corpora import RandomTextGenerator, documents
from tests.support.tables import collect_rows
from yearwise.llm import queries
from yearwise.llm.language_id import identify_languages, train_language_centroids

# Synthetic (language, alphabet) pairs; the first language uses two scripts.
SCRIPTS = [("two", "abcde"), ("two", "абвгд"), ("one", "lmnop")]


@pytest.fixture(scope="module")
def training_docs(spark):
    rng = RandomTextGenerator(4)
    rows = [
        (lang, rng.text(60, alphabet)) for lang, alphabet in SCRIPTS for _ in range(60)
    ]
    rows += [(None, rng.text(60, "uvwxy")), ("one", None), ("mute", "123"), rows[0]]
    return documents(spark, [text for _, text in rows], lang=[lang for lang, _ in rows])


@pytest.fixture(scope="module")
def model(training_docs):
    return train_language_centroids(training_docs, clusters=2, max_examples=50)


def test_learns_centroid_per_script_and_rejects_unknown_language(spark, model):
    rng = RandomTextGenerator(5)
    texts = [
        rng.text(n_words, alphabet).upper()
        for _, alphabet in SCRIPTS
        for n_words in (200, 50_000)
    ]
    texts.append(rng.text(200, "uvwxy"))
    *known_rows, unknown_row = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert model.languages == ["one", "one", "two", "two"]
    assert [row.language for row in known_rows] == ["two"] * 4 + ["one"] * 2
    assert all(0.9 < row.score <= 1 for row in known_rows)
    assert (unknown_row.language, unknown_row.rejected) == (
        "und",
        True,
    ) and unknown_row.nearest in ("one", "two")


def test_training_is_independent_of_partitioning(training_docs, model):
    retrained_model = train_language_centroids(
        training_docs.repartition(5), clusters=2, max_examples=50
    )
    assert np.array_equal(retrained_model.centroids, model.centroids)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, None), (1, ""), (None, "12 ?! ² Ⅷ 😀\n"), (2, "漢")]
    result_df = identify_languages(documents(spark, rows), model)
    predictions = {row.text: (row.nearest, row.score) for row in result_df.collect()}
    assert predictions.pop("漢")[0] != "und"
    assert list(predictions.values()) == [("und", 0.0)] * 3


def test_handles_empty_tables(spark, model):
    empty_df = documents(spark, [], lang=[])
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(
            documents(spark, ["abc"]), train_language_centroids(empty_df)
        )
        .first()
        .nearest
        == "und"
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample_documents):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.language_id(spark, sample_dir))
    }
    held_out = [
        doc
        for doc in sample_documents
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    ]
    assert len(rows_by_id) == len(sample_documents)
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in rows_by_id.items() if row["held_out"]
    }
    assert (
        np.mean(
            [rows_by_id[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        >= 0.98
    )
    assert np.mean([rows_by_id[doc["doc_id"]]["rejected"] for doc in held_out]) <= 0.05
