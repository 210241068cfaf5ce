import math
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    documents,
    split_words,
)
from tests.support.tables import assert_same_rows
from yearwise.llm import queries
from yearwise.llm.language_model import score_texts, train_language_model

BEGIN, END = " begin", " end"


class ReferenceKneserNeyModel:
    """Reference implementation of modified Kneser-Ney smoothing that follows the definition directly."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.discounted = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for _ in range(order):
            discounts = self.discounts(Counter(counts.values()))
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                discount = discounts[min(count, 3) - 1]
                self.discounted[ngram] = count - discount
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += discount
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (BEGIN,) else 1
            counts = lower_order_counts

    @staticmethod
    def discounts(n):
        if n[1] and n[2] and n[3]:
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return estimates
        return [0.5, 1.0, 1.5]

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*[tokens[offset:] for offset in range(self.order)]))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        return (
            (self.discounted.get(ngram, 0) + self.freed[ngram[:-1]] * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    def scores(self, rows):
        denominator = self.words.total() + len(self.words) + 1
        for doc_id, text in rows:
            ngrams = self.grams(text)
            score = math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams)
            yield {
                "doc_id": doc_id,
                "n_tokens": len(ngrams),
                "n_known": sum(ngram[-1] in self.words for ngram in ngrams),
                "base_score": math.fsum(
                    math.log10((self.words[ngram[-1]] + 1) / denominator)
                    for ngram in ngrams
                ),
                "score": score,
                "perplexity": 10 ** (-score / len(ngrams)),
            }


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_normalized_reference_model(spark, order):
    rng = RandomTextGenerator(14)
    words = rng.words(300)
    weights = [1 / rank for rank in range(1, 301)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(1, 30))) for _ in range(200)
    ]
    training = [
        *EDGE_CASE_TEXTS,
        *texts[:150],
        *texts[:5],
        "again and " * 70_000,
        "w" * 40 + "1 " + "w" * 31,
    ]
    rows = [
        *enumerate([*training, *texts[150:], "never seen", "w" * 40 + "2"]),
        (None, texts[0]),
        (0, None),
    ]
    reference = ReferenceKneserNeyModel(training, order)
    for ngram in reference.grams(texts[0] + " unseen")[:5]:
        assert sum(
            reference.probability((*ngram[:-1], word))
            for word in [*reference.words, "?"]
        ) == pytest.approx(1)

    model = train_language_model(
        documents(spark, training), order, max_shard_bytes=60_000
    )
    assert (model.train_tokens, model.distinct_tokens) == (
        reference.words.total(),
        len(reference.words),
    )
    assert_same_rows(
        score_texts(documents(spark, rows), model), list(reference.scores(rows))
    )


@pytest.mark.parametrize("training", [[], ["one"]], ids=["nothing", "one-word"])
def test_handles_tiny_corpora_and_empty_input(spark, training):
    model = train_language_model(documents(spark, training))
    rows = [(1, "one two"), (2, None)]
    assert_same_rows(
        score_texts(documents(spark, rows), model),
        list(ReferenceKneserNeyModel(training, 3).scores(rows)),
    )
    assert score_texts(documents(spark, []), model).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample_documents):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    reference = ReferenceKneserNeyModel(
        [text for doc_id, text in rows if not held_out[doc_id]], 3
    )
    train_tokens = reference.words.total()
    expected = [
        {**row, "held_out": held_out[row["doc_id"]], "train_tokens": train_tokens}
        for row in reference.scores(rows)
    ]
    assert_same_rows(queries.language_model_scores(spark, sample_dir), expected)
    assert (
        sum(row["score"] - row["base_score"] for row in expected if row["held_out"]) > 0
    )
