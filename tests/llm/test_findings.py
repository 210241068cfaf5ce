import pytest

from tests.llm.corpora import documents
from tests.support.tables import assert_same_rows, collect_rows
from yearwise.llm import findings
from yearwise.llm.findings import join_findings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_matches_plain_join_despite_bitmap_collisions(spark, monkeypatch, how):
    monkeypatch.setattr(findings, "MAX_PAGES", 2)
    rows = [*enumerate(["text"] * 300, -5), (None, "no id"), (3, None)]
    docs = documents(spark, rows, page=["clashes"] * len(rows), bits=[None] * len(rows))
    findings_df = spark.range(-3, 150_000, 3).selectExpr(
        "int(id) AS doc_id", "id * 2 AS finding"
    )
    assert_same_rows(
        join_findings(docs, findings_df, ["doc_id"], how),
        collect_rows(docs.join(findings_df, "doc_id", how)),
    )


def test_prefilters_texts_before_shuffle_and_avoids_sort_merge_join(spark, capsys):
    docs = spark.range(1000).selectExpr("id AS doc_id", "string(id) AS text")
    join_findings(docs, spark.range(10).toDF("doc_id"), ["doc_id"]).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning(doc_id") < plan.index(
        "BroadcastHashJoin"
    )
    assert "SortMergeJoin" not in plan
