import itertools
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    documents,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_rows
from yearwise.llm import queries
from yearwise.llm.mixing import (
    golden_stride,
    mixed_texts,
    plan_mix,
    allocate_budget,
    count_corpus_words,
)


def reference_allocation(budget, weights, limits):
    capped = set()
    while True:
        remaining, total_weight = budget - sum(limits[s] for s in capped), sum(
            w for s, w in weights.items() if s not in capped
        )
        targets = {
            s: limits[s] if s in capped else remaining * weights[s] / total_weight
            for s in weights
        }
        if not (over_limit := {s for s in targets if targets[s] > limits[s]}):
            return targets
        capped |= over_limit


def test_redistributes_excess_budget_from_capped_sources():
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    limits = {"a": 10, "b": 500, "c": 70, None: 0}
    assert (
        allocate_budget(120, weights, limits)
        == {"a": 10, "b": 40, "c": 70, None: 0}
        == reference_allocation(120, weights, limits)
    )
    assert allocate_budget(1000, {"a": 1, "b": 0}, limits) == {
        "a": 10,
        "b": 0,
        "c": 0,
        None: 0,
    }


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 2**16, 510_510])
def test_golden_stride_yields_low_discrepancy_permutation(slots):
    points = np.arange(slots) * golden_stride(slots) % slots
    assert np.array_equal(np.sort(points), np.arange(slots))
    for fraction in (0.01, 1 / 3, 0.5):
        mask = points < fraction * slots
        assert np.abs(np.cumsum(mask - mask.mean())).max() < 1 + np.log10(slots)


def test_mix_packs_document_chunks_into_full_interleaved_blocks(spark):
    rng = RandomTextGenerator(11)
    texts = [
        *EDGE_CASE_TEXTS,
        *[rng.text(rng.randint(1, 90)) for _ in range(150)],
        rng.text(9000),
    ]
    rows = [
        *enumerate(texts),
        (None, "without an id"),
        (500, "sent twice"),
        (500, "sent twice"),
    ]
    sources = [
        *rng.choices(["big", "big", "big", "small", None, "unwanted"], k=len(rows) - 4),
        *["big"] * 4,
    ]
    sources[0] = "wordless"
    docs = documents(spark, rows, source=sources)
    weights = {"big": 2, "small": 3, None: 0.1, "wordless": 1}
    word_counts = Counter()
    for (_, text), source in zip(rows, sources):
        word_counts[source] += len(split_words(text))
    targets = reference_allocation(
        18_000, weights, {source: 2 * count for source, count in word_counts.items()}
    )

    mix = plan_mix(count_corpus_words(docs), weights, 18_000, block_words=50)
    chunks = mixed_texts(docs, mix).orderBy("slot", "position").collect()
    usage = collect_rows(mix.usage)
    slots = [
        list(slot) for _, slot in itertools.groupby(chunks, lambda chunk: chunk.slot)
    ]
    assert [slot[0].slot for slot in slots] == list(range(len(slots)))
    for slot in slots:
        assert len({chunk.source for chunk in slot}) == 1
        assert [chunk.position for chunk in slot] == [
            0,
            *itertools.accumulate(chunk.n_words for chunk in slot[:-1]),
        ]
    for chunk in chunks:
        expected_words = split_words(dict(rows)[chunk.doc_id])[chunk.first_word :][
            : chunk.n_words
        ]
        assert (
            split_words(chunk.text.translate(ASCII_LOWER)) == expected_words
            and len(expected_words) == chunk.n_words
        )
    for source, target in targets.items():
        block_sizes = [
            sum(chunk.n_words for chunk in slot)
            for slot in slots
            if slot[0].source == source
        ]
        assert set(block_sizes[:-1]) <= {50} and sum(block_sizes) == round(target)
        assert sum(row["taken"] for row in usage if row["source"] == source) == round(
            target
        )
        source_mask = np.array([slot[0].source == source for slot in slots])
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 3
    assert len(usage) == len(rows)
    assert all(
        row["taken"] <= (row["source"] != "unwanted") * 2 * row["size"] for row in usage
    )
    assert_same_rows(
        plan_mix(
            count_corpus_words(docs.repartition(7)), weights, 18_000, block_words=50
        ).usage,
        usage,
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [], source=[])
    mix = queries.standard_mix(docs)
    assert mix.usage.collect() == mixed_texts(docs, mix).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir, sample_documents):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.source_mix(spark, sample_dir))
    }
    word_counts, sampled_counts = Counter(), Counter()
    for doc in sample_documents:
        word_counts[doc["source"]] += len(split_words(doc["text"]))
        sampled_counts[doc["source"]] += rows_by_id[doc["doc_id"]]["taken"]
    weights = dict(zip(sorted(word_counts), itertools.cycle([3, 1, 2])))
    targets = reference_allocation(
        1.5 * word_counts.total(),
        weights,
        {source: 2 * count for source, count in word_counts.items()},
    )
    for doc in sample_documents:
        row, source = rows_by_id.pop(doc["doc_id"]), doc["source"]
        assert (row["size"], row["source_size"]) == (
            len(split_words(doc["text"])),
            word_counts[source],
        )
        assert (
            row["target"] == pytest.approx(targets[source])
            and abs(sampled_counts[source] - row["target"]) <= 0.5
        )
        assert 0 <= row["taken"] <= 2 * row["size"]
    assert not rows_by_id
