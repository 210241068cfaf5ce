from collections import Counter

from yearwise.llm.corpus import stratified_sample


def test_caps_majority_class_and_keeps_minority_class_regardless_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id < 40, NULL, 'common') AS label"
    )
    sample, repartitioned_sample = (
        stratified_sample(df.repartition(n), ["label"], 333, seed=1).collect()
        for n in (1, 5)
    )
    label_counts = Counter(row.label for row in sample)
    assert label_counts[None] == 40 and 300 < label_counts["common"] <= 333
    assert set(sample) == set(repartitioned_sample)
