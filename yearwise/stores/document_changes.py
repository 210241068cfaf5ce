"""Creates, updates and deletes on the document store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    expr,
    lit,
    substring,
    when,
)

from yearwise.operators.joins import filter_by_keys
from yearwise.schema import MEASURE_PARENTS, PATCHABLE_MEASURES, SUB_DOCUMENTS
from yearwise.stores.change_log import ChangeLog, has_any_measure
from yearwise.stores.documents import measure_paths, nest_documents, sortable_hex

_PREFIX_DIGITS = 8
_PREFIX_COUNT = 16**_PREFIX_DIGITS


def find_unused_id_prefix(documents: DataFrame) -> str:
    """Return an unused eight-digit hex id prefix, greater than all existing prefixes if possible."""
    prefix = conv(substring("_id", 1, _PREFIX_DIGITS), 16, 10).cast("bigint")
    used_prefixes = documents.select(prefix.alias("prefix"))
    unused_prefix = used_prefixes.agg(coalesce(F.max("prefix") + 1, lit(0))).first()[0]
    if unused_prefix == _PREFIX_COUNT:
        candidates = used_prefixes.select((col("prefix") - 1).alias("prefix")).subtract(
            used_prefixes
        )
        unused_prefix = candidates.agg(F.max("prefix")).first()[0]
    return f"{unused_prefix:0{_PREFIX_DIGITS}x}"


def generate_document_id(prefix: str) -> Column:
    """Generate the id for a new document. Ids are deterministic and increase with ``seq``."""
    return concat(lit(prefix), sortable_hex(col("seq")))


def build_new_documents(log: ChangeLog, prefix: str) -> DataFrame:
    """Build one document per valid create, regardless of existing documents."""
    creates = (
        log.creates().distinct().withColumn("country_id", lit(None).cast("bigint"))
    )
    return nest_documents(creates, generate_document_id(prefix))


def receipts(log: ChangeLog, prefix: str) -> DataFrame:
    """Map each valid create's ``seq`` to its generated ``_id``."""
    return (
        log.creates()
        .select("seq")
        .distinct()
        .withColumn("_id", generate_document_id(prefix))
    )


def get_patchable_values(documents: DataFrame) -> DataFrame:
    """Return the current values of each document's patchable measures."""
    return documents.selectExpr(
        "_id AS target", "TRUE AS holds_rates", *measure_paths(PATCHABLE_MEASURES)
    )


def _patch_sub_document(parent: str) -> Column:
    """Apply updates to a sub-document; a null one is created only if any of its fields is updated."""
    fields = {name: f"{parent}.{name}" for name in SUB_DOCUMENTS[parent]}
    patchable = [name for name in fields if name in PATCHABLE_MEASURES]
    fields |= {
        name: f"coalesce(sent_{name}, {fields[name]}) AS {name}" for name in patchable
    }
    patched_struct = expr(f"struct({', '.join(fields.values())})")
    return when(has_any_measure(patchable), patched_struct).otherwise(col(parent))


def edited(documents: DataFrame, net_edits: DataFrame) -> DataFrame:
    """Apply net edits, dropping deleted documents and patching updated ones."""
    patched = {
        parent: _patch_sub_document(parent)
        for parent in {MEASURE_PARENTS[name] for name in PATCHABLE_MEASURES}
    }
    return (
        documents.join(net_edits.withColumnRenamed("target", "_id"), "_id", "left")
        .where("deleted_at IS NULL")
        .withColumns(patched)
        .select(*documents.columns)
    )


def outcomes(documents: DataFrame, log: ChangeLog) -> DataFrame:
    """Return ``seq``, ``op`` and ``outcome`` for every change without applying the log."""
    created = (
        log.creates()
        .selectExpr("seq", "'create' AS op", "'created' AS outcome")
        .distinct()
    )
    partial_outcomes = created.unionByName(log.invalid().drop("reason"))
    stored_values = filter_by_keys(
        get_patchable_values(documents),
        log.edits().select("target").distinct(),
        ["target"],
    )
    return partial_outcomes.unionByName(log.edit_outcomes(stored_values))
