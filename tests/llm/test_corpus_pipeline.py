from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    documents,
    split_words,
)
from yearwise.sources.scratch import materialize

FOOTER = "This footer is on many pages"
REPEATED = 99


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write synthetic input tables and return their directory.

    Documents 0-39 are toxic, 40-139 are clean, 140 is a near duplicate, 141 contains a benchmark
    item, and the rest are edge cases.
    """
    rng = RandomTextGenerator(17)
    tables_dir = tmp_path_factory.mktemp("planted")
    benchmark_text = rng.text(15)
    clean_texts = [rng.text(80) for _ in range(100)]
    # "zorblax" is a synthetic stand-in for a toxic term.
    texts = [f"{rng.text(80)} zorblax" for _ in range(40)] + clean_texts
    texts = [
        f"{text}\n{FOOTER}" if i % 2 == 0 else text for i, text in enumerate(texts)
    ]
    texts += [
        rng.edited(clean_texts[1], 1),
        f"{rng.text(30)} {benchmark_text}",
        rng.text(20_000),
        *EDGE_CASE_TEXTS[:6],
    ]
    rows = [*enumerate(texts), (None, rng.text(80)), (REPEATED, texts[REPEATED])]
    docs = documents(spark, rows, source=rng.choices(["a", "b", None], k=len(rows)))
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        str(tables_dir / "documents.parquet")
    )
    labels_df = spark.range(140).selectExpr(
        "id AS doc_id", "1 AS quality", "int(id < 40) AS toxic"
    )
    labels_df.write.parquet(str(tables_dir / "labels.parquet"))
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(tables_dir / "benchmark.parquet"))
    return str(tables_dir)


def test_each_stage_removes_only_targeted_content(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    expected_ids = {row.doc_id for row in docs.collect()}
    expected_dtypes = docs.dtypes
    for (_, stage), dropped_ids in zip(
        filter_stages, [set(range(40)), set(), {140}, {141}], strict=True
    ):
        docs, expected_ids = (
            materialize(stage(spark, docs, planted)),
            expected_ids - dropped_ids,
        )
        rows = docs.collect()
        assert docs.dtypes == expected_dtypes
        assert Counter(row.doc_id for row in rows) == Counter([*expected_ids, REPEATED])
    assert [row.doc_id for row in rows if FOOTER in (row.text or "")] == [40]
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert {(row.n_lines, row["_id"], row["with.dot"]) for row in rows} == {
        ("extra",) * 3
    }

    chunks = mix_stage(spark, docs, planted).collect()
    assert {chunk.doc_id for chunk in chunks} <= expected_ids
    total_words = sum(len(split_words(row.text)) for row in rows)
    assert sum(len(split_words(chunk.text)) for chunk in chunks) == pytest.approx(
        1.5 * total_words, abs=2
    )


def test_run_returns_empty_mix_for_empty_tables(spark, planted, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{planted}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    mix_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mix_df.collect() == [] and {"slot", "doc_id", "text"} <= set(mix_df.columns)
