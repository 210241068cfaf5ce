"""Near-duplicate document clustering.

Documents whose min-max signatures match in a band share an LSH bucket. A bucket's *pivot* is its
smallest id, and buckets with the same pivot form a *candidate group*. Groups are never exploded into
all pairs, nor truncated. Each stage passes only unresolved candidates to the next:

1. Link documents with identical shingle sets and keep one representative.
2. Compare each group member with the pivot. This resolves most groups.
3. In the remaining groups, prune members that share too few shingles with other components to
   match. This eliminates groups caused by shared boilerplate.
4. If many members are still outside a group's largest component, compare them with the group's
   most representative members.
5. Compare those still outside with all other members.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, expr, lit, struct

from yearwise.llm.components import connected_components
from yearwise.llm.corpus import prepare_for_skew_join, text_bytes
from yearwise.llm.findings import join_findings
from yearwise.llm.min_max_hash import NearDuplicateConfig, shingles, compute_signatures
from yearwise.llm.tiles import block_count, confirm_links
from yearwise.sources.scratch import materialize

# Above this many blocks outside the largest component, an extra round is cheaper than a full comparison.
MANY_BLOCKS = 8


def _candidate_groups(signed: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return each ``pivot``'s group members, itself included, with the block count of their largest shared bucket."""
    members = signed.select("doc_id", "size", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("pivot"),
            F.max("doc_id").alias("last"),
            block_count(config).alias("blocks"),
        )
        .where("pivot < last")
    )
    return (
        members.join(prepare_for_skew_join(shared_buckets), "bucket")
        .groupBy("pivot", "doc_id", "size")
        .agg(ceil(F.max("blocks")).alias("outer_blocks"))
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("parent", "doc_id")).drop("parent")


def _unresolved_members(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return members of groups that span multiple components, flagging those ``outside`` the largest."""
    unresolved_groups = (
        members.groupBy("pivot", "component")
        .agg(block_count(config).alias("blocks"))
        .groupBy("pivot")
        .agg(
            F.max(struct("blocks", "component")).alias("main"),
            F.sum("blocks").alias("blocks"),
        )
        .where("blocks > main.blocks")
    )
    tiling_columns = {
        "outside": expr("component != main.component"),
        "outer_blocks": expr("ceil(blocks - main.blocks)"),
        "inner_blocks": expr("ceil(main.blocks)"),
    }
    return materialize(
        members.join(prepare_for_skew_join(unresolved_groups), "pivot")
        .withColumns(tiling_columns)
        .drop("main", "blocks")
    )


def _max_match_sizes(
    members: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Compute ``reach`` per ``doc_id`` and ``size``: the largest set size it could match in another component.

    At threshold ``t``, two sets match only if their intersection is at least ``t / (1 + t)`` of their
    summed sizes. The intersection is bounded by the number of shingles that either set shares with
    all other components combined.
    """
    member_texts = texts.join(
        members.select("doc_id", "component").distinct().hint("shuffle_hash"), "doc_id"
    )
    sets = materialize(
        member_texts.select(
            "doc_id", "component", shingles("data", config).alias("shingles")
        )
    )
    doc_shingles = sets.selectExpr(
        "doc_id",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("shared"))
        .where("shared")
    )
    numerator, denominator = config.threshold.as_integer_ratio()
    return (
        doc_shingles.join(prepare_for_skew_join(shared_shingles), "shingle")
        .groupBy("doc_id", "size")
        .count()
        .where(config.reached(col("count"), col("size")))
        .selectExpr(
            "doc_id",
            "size",
            f"count * {numerator + denominator} div {numerator} - size AS reach",
        )
    )


def _filter_by_match_size(members: DataFrame) -> DataFrame:
    """Keep members that could match within their group. The smaller set of any match has ``reach >= size``."""
    min_sizes = (
        members.where("reach >= size")
        .groupBy("pivot")
        .agg(F.min("size").alias("smallest"))
    )
    return materialize(
        members.join(prepare_for_skew_join(min_sizes), "pivot")
        .where("reach >= smallest")
        .drop("smallest")
    )


def _outsiders_and_representatives(
    members: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return each group's ``outside`` members plus one inner block of representatives.

    Members are hashed into buckets, each represented by the member with the highest ``reach / size``.
    """
    member_columns = ["doc_id", "component", "outer_blocks"]
    hash_bucket = expr(
        f"pmod(hash(doc_id), greatest({config.tile_shingles} div size, 1))"
    )
    best_member = F.max(struct(col("reach") / col("size"), *member_columns)).alias(
        "widest"
    )
    representatives = (
        members.groupBy("pivot", hash_bucket)
        .agg(best_member)
        .selectExpr("pivot", "widest.*", "false AS outside")
    )
    sides = [
        side.select("pivot", *member_columns, "outside")
        for side in (members.where("outside"), representatives)
    ]
    return DataFrame.union(*sides).withColumn("inner_blocks", lit(1))


def _find_match_edges(
    groups: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return edges that connect, directly or transitively, every matching pair within a candidate group."""
    pivot_candidates = groups.selectExpr(
        "*", "doc_id AS component", "doc_id != pivot AS outside", "1 AS inner_blocks"
    )
    components = connected_components(
        confirm_links(pivot_candidates, texts, config, among_outsiders=False)
    )

    members = _unresolved_members(
        _with_component(groups.where("doc_id != pivot"), components), config
    )
    if members.isEmpty():
        return components
    members = materialize(
        members.join(_max_match_sizes(members, texts, config), ["doc_id", "size"])
    )
    members = _unresolved_members(_filter_by_match_size(members), config)

    large_groups = members.where(col("outer_blocks") > MANY_BLOCKS)
    if not large_groups.isEmpty():
        representative_edges = confirm_links(
            _outsiders_and_representatives(large_groups, config),
            texts,
            config,
            among_outsiders=False,
        )
        components = connected_components(components.union(representative_edges))
        members = _unresolved_members(_with_component(members, components), config)
    return components.union(confirm_links(members, texts, config, among_outsiders=True))


def find_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster documents into connected components by the similarity of their word shingle sets.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text shorter than the
    shingle length forms a single shingle. Two documents are linked if the Jaccard similarity of
    their sets is at least the threshold.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the component) and ``kept`` (whether this document has that id). Null texts and texts with no
    words match nothing. Rows with the same id are kept or dropped together. Rows with a null id are
    not compared and are always kept.
    """
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("data"))
    signatures = materialize(compute_signatures(texts, config))
    valid_signatures = signatures.where("size > 0 AND doc_id IS NOT NULL")
    canonical_ids = valid_signatures.groupBy("set_digest").agg(
        F.min("doc_id").alias("first_id")
    )
    with_canonical_id = materialize(
        valid_signatures.join(prepare_for_skew_join(canonical_ids), "set_digest").drop(
            "set_digest"
        )
    )
    exact_match_edges = with_canonical_id.where("doc_id != first_id").select(
        "doc_id", "first_id"
    )

    groups = materialize(
        _candidate_groups(with_canonical_id.where("doc_id = first_id"), config)
    )
    candidate_texts = materialize(
        join_findings(texts, groups.select("doc_id"), ["doc_id"], "left_semi")
    )
    components = connected_components(
        _find_match_edges(groups, candidate_texts, config).union(exact_match_edges)
    )
    return _with_component(signatures, components).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component AS component_id",
        "component <=> doc_id AS kept",
    )
