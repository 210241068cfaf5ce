from collections import defaultdict

import pytest

from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    documents,
    sha256,
)
from tests.support.tables import assert_same_rows
from yearwise.llm import exact_dedup, queries
from yearwise.llm.exact_dedup import TextIndex, find_exact_duplicates


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").translate(ASCII_LOWER)].append(doc_id)
    for doc_id, text in rows:
        text = (text or "").translate(ASCII_LOWER)
        keep_id = max(
            (member_id for member_id in ids_by_text[text] if member_id is not None),
            default=None,
        )
        dedup_fields = {
            "keep_id": keep_id,
            "group_size": len(ids_by_text[text]),
            "kept": doc_id == keep_id,
        }
        yield {"doc_id": doc_id, **dedup_fields, "text_sha256": sha256(text)}


@pytest.mark.parametrize("key_bits", [63, 3], ids=["usual", "colliding"])
def test_groups_match_brute_force_despite_hash_collisions(spark, tmp_path, key_bits):
    rng = RandomTextGenerator(12)
    long_text = rng.text(50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *rng.choices(rng.words(150), k=300),
        *["Hot", "hOT"] * 100,
        long_text,
        long_text,
        long_text + " ",
    ]
    rows = [
        *enumerate(texts),
        (None, "hot"),
        (None, "no id"),
        (None, "NO ID"),
        (900, "twice"),
        (900, "twice"),
    ]
    index = TextIndex(spark, str(tmp_path), bucket_bytes=100_000, key_bits=key_bits)
    assert_same_rows(index.add(documents(spark, rows)), list(brute_force(rows)))


def test_incremental_batches_split_and_rewrite_only_affected_buckets(spark, tmp_path):
    rng = RandomTextGenerator(13)
    first_batch = [(i, rng.text(20)) for i in range(100)]
    second_batch = [(i, rng.text(20)) for i in range(100, 400)] + [
        (400, first_batch[5][1]),
        (-1, first_batch[6][1]),
    ]
    third_batch = [(500, first_batch[7][1])]
    ingested_rows, directories = [], []
    for batch in (first_batch, second_batch, third_batch):
        index = TextIndex(spark, str(tmp_path), bucket_bytes=8000)
        ingested_rows += batch
        assert_same_rows(
            index.add(documents(spark, batch)),
            list(brute_force(ingested_rows))[-len(batch) :],
        )
        directories.append(index.directory)
    assert 0 < directories[0].depth < directories[1].depth
    assert all(bucket.size <= 8000 for bucket in directories[2].buckets)
    assert len(set(directories[1].buckets) - set(directories[2].buckets)) == 1
    assert index.entries().count() == 400
    bucket = directories[2].buckets[-1]
    assert {
        row.key >> 63 - bucket.depth for row in index.entries([bucket]).collect()
    } == {bucket.prefix}


@pytest.mark.parametrize("key_bits", [63, 8], ids=["usual", "colliding"])
def test_final_batch_is_fully_deduplicated_and_closes_index(spark, tmp_path, key_bits):
    rng = RandomTextGenerator(14)
    first_batch = [(i, rng.text(20)) for i in range(-20, 0)]
    texts = [
        *EDGE_CASE_TEXTS,
        *[rng.text(20) for _ in range(200)],
        first_batch[3][1],
        "Hot",
        "hOT",
    ]
    final_batch = [
        *enumerate(texts),
        (None, "hot"),
        (None, "no id"),
        (900, "twice"),
        (900, "twice"),
        (900, "same id"),
    ]
    TextIndex(spark, str(tmp_path), bucket_bytes=8000, key_bits=key_bits).add(
        documents(spark, first_batch)
    )
    result_df = TextIndex(spark, str(tmp_path), bucket_bytes=8000).add(
        documents(spark, final_batch), last=True
    )
    assert_same_rows(
        result_df, list(brute_force(first_batch + final_batch))[len(first_batch) :]
    )
    with pytest.raises(ValueError, match="last delivery"):
        TextIndex(spark, str(tmp_path)).add(documents(spark, first_batch))


def test_find_exact_duplicates_does_not_store_unique_texts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "scratch_folder", lambda *_: str(tmp_path))
    rng = RandomTextGenerator(15)
    rows = list(enumerate([*[rng.text(50) for _ in range(100)], "Copy", "cOPY"]))
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows)), list(brute_force(rows))
    )
    stored_texts = [
        entry.data for entry in TextIndex(spark, str(tmp_path)).entries().collect()
    ]
    assert len(stored_texts) == 101
    assert [data for data in stored_texts if data is not None] == [b"copy"]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_documents):
    expected = list(
        brute_force([(doc["doc_id"], doc["text"]) for doc in sample_documents])
    )
    assert_same_rows(queries.exact_dedup(spark, sample_dir), expected)
