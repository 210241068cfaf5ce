import re
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    documents,
    sha256,
)
from tests.support.tables import assert_same_rows, read_parquet_rows
from yearwise.llm import queries
from yearwise.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force(rows, items):
    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
            )
        )

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]]
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "hit_words": sorted(hit_positions),
            "item_ids": sorted(item_ids - {None}),
        }


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0], ids=["broadcast", "shuffled"])
def test_contamination_matches_brute_force(spark, max_broadcast):
    rng = RandomTextGenerator(15)
    passage = rng.words(30)
    null_id_text = rng.text(12)
    items = [
        (1, " ".join(passage)),
        (2, " ".join(passage[10:25])),
        (2, "Éa"),
        (3, "one, two"),
        (4, "a b c d"),
    ]
    items += [
        (5, "ha " * 12),
        (6, None),
        (7, "?!"),
        (None, null_id_text),
        (3, "one, two"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{rng.text(n % 3)} {'_'.join(passage[n : 2 * n])}" for n in range(8, 22)],
        " ".join([*passage[:9], "other", *passage[10:]]),
        "ONE two one\ntwo one",
        "éa ÉA",
        "a b c",
        "b c d a b c d",
        "ha " * 9,
        "ha " * 500,
        f"{rng.text(30_000)} {null_id_text}",
    ]
    rows = [
        *enumerate(texts),
        (None, "one two"),
        (None, "two one"),
        (90, "Éa"),
        (90, "Éa"),
        (90, "clean"),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        max_broadcast=max_broadcast,
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "hit_words", "item_ids"),
        list(brute_force(rows, items)),
    )


def test_lower_containment_extends_prefix_and_matches_edited_ngrams(spark):
    words = RandomTextGenerator(16).words(10)
    edits = [{index} for index in range(10)] + [{2, 7}]
    docs = documents(
        spark,
        [
            " ".join("other" if i in edit else word for i, word in enumerate(words))
            for edit in edits
        ],
    )
    result_df = find_contamination(
        docs,
        spark.createDataFrame([(1, " ".join(words))], BENCHMARK_SCHEMA),
        containment=5 / 8,
    )
    assert [row.item_ids for row in result_df.orderBy("doc_id").collect()] == [
        [1]
    ] * 10 + [[]]


def test_handles_empty_tables(spark):
    benchmark_df = spark.createDataFrame([(1, "some words")], BENCHMARK_SCHEMA)
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []
    assert (
        find_contamination(documents(spark, ["some words"]), benchmark_df.limit(0))
        .first()
        .hit_words
        == []
    )


def test_query_matches_brute_force_on_sample_data_without_python_udfs(
    spark, sample_dir, sample_documents, capsys
):
    items = [
        (item["item_id"], item["text"])
        for item in read_parquet_rows(sample_dir, "benchmark")
    ]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_words": row["n_words"],
            "n_hit": len(row["hit_words"]),
            "n_items": len(row["item_ids"]),
            "items_sha256": sha256(",".join(sorted(map(str, row["item_ids"])))),
            "contaminated": bool(row["hit_words"]),
        }
        for row in brute_force(
            [(doc["doc_id"], doc["text"]) for doc in sample_documents], items
        )
    ]
    result_df = queries.decontamination(spark, sample_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(result_df, expected)
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
