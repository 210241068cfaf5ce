import itertools

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    documents,
    split_words,
)
from tests.support.tables import assert_same_rows
from yearwise.llm import components, near_dedup, queries, tiles
from yearwise.llm.min_max_hash import NearDuplicateConfig
from yearwise.llm.near_dedup import find_near_duplicates


def reference_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force(rows):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in itertools.combinations(shingles.items(), 2)
        if set_a
        and 4 * (overlap := len(set_a & set_b))
        >= 3 * (len(set_a) + len(set_b) - overlap)
    ]
    roots = reference_components(shingles, edges)
    return [
        {
            "doc_id": node,
            "n_shingles": len(shingles[node]),
            "component_id": roots[node],
            "kept": roots[node] == node,
        }
        for node, _ in rows
    ]


@pytest.mark.parametrize(
    "rule",
    [
        NearDuplicateConfig(),
        NearDuplicateConfig(bands=12, band_rows=1, tile_shingles=1500),
    ],
    ids=["usual", "tiled"],
)
def test_groups_match_brute_force(spark, rule):
    rng = RandomTextGenerator(8)
    original = rng.text(100)
    boilerplate = rng.text(80)
    edit_chain = [rng.text(60)]
    for _ in range(25):
        edit_chain.append(rng.edited(edit_chain[-1], 1))
    at_threshold = rng.words(44)
    below_threshold = rng.words(45)
    long_text = rng.text(40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[rng.edited(original, rng.randint(1, 4)) for _ in range(80)],
        *[f"{boilerplate} {rng.text(rng.randint(5, 40))}" for _ in range(80)],
        *["One two\tTHREE"] * 20,
        "one two three",
        "three two one",
        *map(
            " ".join,
            [at_threshold, at_threshold[:34], below_threshold, below_threshold[:34]],
        ),
        long_text,
        rng.edited(long_text, 100),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -10))
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), rule), brute_force(rows)
    )


def test_few_members_of_large_groups_need_exhaustive_comparison(spark, monkeypatch):
    rng = RandomTextGenerator(18)
    unmatched_counts = []
    original = rng.text(150)
    boilerplate = rng.text(100)
    # The lowest IDs become the pivots, but their texts are too dissimilar to match most other copies.
    texts = [rng.edited(original, n_edits) for n_edits in [7] * 10 + [1, 2, 3, 6] * 100]
    texts += [f"{boilerplate} {rng.text(20)}" for _ in range(200)]

    def confirm_links_spy(members, texts, rule, among_outsiders):
        unmatched_counts.append(members.where("outside").count())
        return tiles.confirm_links(members, texts, rule, among_outsiders)

    monkeypatch.setattr(near_dedup, "confirm_links", confirm_links_spy)
    rows = list(enumerate(texts))
    rule = NearDuplicateConfig(bands=12, band_rows=1, tile_shingles=1500)
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), rule), brute_force(rows)
    )
    pivot_pass_count, representative_pass_count, exhaustive_pass_count = (
        unmatched_counts
    )
    assert pivot_pass_count > representative_pass_count > 10 * exhaustive_pass_count


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "a b"), (2, None), (None, "a b")]
    result = (
        find_near_duplicates(documents(spark, rows))
        .orderBy("doc_id", "n_shingles")
        .collect()
    )
    assert result == [
        (None, 1, None, True),
        *[(1, 1, 1, True)] * 2,
        (2, 0, 1, False),
        (2, 1, 1, False),
    ]
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_min_max_hash_estimates_jaccard_similarity_without_bias():
    rule = NearDuplicateConfig(shingle_words=1)
    rng = RandomTextGenerator(9)
    matches = []
    for _ in range(300):
        words = [str(rng.random()).encode() for _ in range(40)]
        signature_a, signature_b = rule.signatures(
            rule.shingle_sets([b" ".join(words[:30]), b" ".join(words[10:])])
        )
        matches.append(signature_a == signature_b)
    assert np.allclose(
        [np.mean(half) for half in np.split(np.array(matches), 2, axis=1)],
        0.5,
        atol=0.015,
    )
    assert np.mean(matches, axis=1).var() < 1.2 * 0.25 / 128


def test_connected_components_merges_edges_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    nodes = RandomTextGenerator(10).sample(range(120), 120)
    edges = [*zip(nodes[:50], nodes[1:51]), *[(nodes[60], leaf) for leaf in nodes[60:]]]
    result = components.connected_components(session.createDataFrame(edges)).collect()
    assert sorted(result) == [
        pair
        for pair in sorted(reference_components(nodes, edges).items())
        if pair[0] != pair[1]
    ]


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_documents):
    expected = brute_force([(doc["doc_id"], doc["text"]) for doc in sample_documents])
    assert_same_rows(queries.near_dedup(spark, sample_dir), expected)
