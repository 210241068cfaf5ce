import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, RandomTextGenerator, documents
from tests.support.tables import assert_same_rows
from yearwise.llm import queries, token_counts, transducer
from yearwise.llm.token_counts import TokenCounter, compile_vocabulary, count_tokens


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_count(model_path):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return lambda text: len(tokenizer.encode(text or ""))


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return compile_vocabulary(model_path)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary)


@settings(deadline=None, max_examples=100)
@given(
    st.lists(
        st.text() | st.text(" ▁\r\n=-etaonsi<>/", max_size=400), min_size=1, max_size=8
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library_count, texts):
    assert counter.count(texts).tolist() == [library_count(text) for text in texts]


def test_counts_match_sentencepiece_for_concatenated_pieces(
    counter, vocabulary, library_count
):
    rng = RandomTextGenerator(2)
    texts = [
        "".join(rng.choices(vocabulary["pieces"], k=20)).replace("▁", separator)
        for separator in ["", " "] * 40
    ]
    assert counter.count(texts).tolist() == [library_count(text) for text in texts]


def test_counts_match_sentencepiece_for_periodic_text_with_unpredictable_chunk_state(
    counter, library_count
):
    texts = [
        prefix + pattern * 3001
        for pattern in (" ", "a", "=", "-", "ab", "\r")
        for prefix in ("", "b")
    ]
    assert counter.count(texts).tolist() == [library_count(text) for text in texts]


def test_state_is_preserved_across_scans_and_transition_table_resets(
    vocabulary, library_count, monkeypatch
):
    monkeypatch.setattr(token_counts, "_SCAN_SYMBOLS", 3 * transducer.CHUNK)
    monkeypatch.setattr(transducer, "_MAX_STATES", 100)
    texts = ["".join(RandomTextGenerator(3).words(500)), "", "a" * 1000]
    assert TokenCounter(vocabulary).count(texts).tolist() == [
        library_count(text) for text in texts
    ]


def test_handles_edge_case_rows_and_empty_input(spark, model_path, library_count):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "<s> </s><unk>", "long text, " * 300_000]),
        (None, "no id"),
        (6, "a"),
    ]
    result_df = count_tokens(documents(spark, rows), model_path)
    expected = [
        {"doc_id": doc_id, "n_tokens": library_count(text)} for doc_id, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", "n_tokens"), expected)
    assert count_tokens(documents(spark, []), model_path).collect() == []


def test_query_matches_sentencepiece_on_sample_data(
    spark, sample_dir, sample_documents, library_count
):
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(doc["text"].encode()),
            "n_tokens": count,
            "over_limit": count > 4096,
        }
        for doc in sample_documents
        for count in [library_count(doc["text"])]
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)
