"""Change log handling shared by the relational and document stores.

Applying a log is equivalent to applying its changes one by one in ``seq`` order, but the log is
never replayed. Updates and deletes, together called edits, only affect pre-existing rows, so any
number of edits to one target can be aggregated into a single net edit: the earliest delete and
the latest value provided for each measure.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from yearwise.functions.numbers import truncate_to_long
from yearwise.functions.text import document_id
from yearwise.operators.cleaning import first_missing_reason
from yearwise.operators.joins import salted_join
from yearwise.operators.series import Series
from yearwise.schema import (
    DEFAULT_CURRENCY,
    MEASURES,
    PATCHABLE_MEASURES,
    RATES,
    REQUEST_IMF_RATE,
    STORED_IMF_RATE,
)


def has_any_measure(measures: Iterable[str]) -> Column:
    """Check whether an edit provides a value for at least one of the measures."""
    return expr(" OR ".join(f"sent_{name} IS NOT NULL" for name in measures))


def has_changed_value() -> Column:
    """Check whether an edit, joined to its target's current values, changes any of them."""

    def any_differs(measures: Iterable[str]) -> Column:
        return expr(
            " OR ".join(
                f"coalesce(sent_{m}, {m}) IS DISTINCT FROM {m}" for m in measures
            )
        )

    return any_differs(PATCHABLE_MEASURES[len(RATES) :]) | (
        col("holds_rates") & any_differs(RATES)
    )


def compact_edits(edits: DataFrame, *target_columns: str) -> DataFrame:
    """Aggregate edits into one net edit per target, keeping the ``target_columns`` that describe it.

    The result can be compacted again with new or duplicate edits.
    """
    return edits.groupBy("target", *target_columns).agg(
        F.min("deleted_at").alias("deleted_at"),
        *[
            expr(f"max_by(sent_{name}, seq_{name}) AS sent_{name}")
            for name in PATCHABLE_MEASURES
        ],
        *[expr(f"max(seq_{name}) AS seq_{name}") for name in PATCHABLE_MEASURES],
    )


@dataclass(frozen=True)
class ChangeLog:
    """A log normalized to the store schema, with a ``target`` id and any validation error in ``flaw``."""

    rows: DataFrame

    @classmethod
    def of_records(cls, changes: DataFrame) -> Self:
        """Build a change log for the relational store."""
        return cls._of(changes, col("record_id"))

    @classmethod
    def of_documents(cls, changes: DataFrame) -> Self:
        """Build a change log for the document store."""
        return cls._of(changes, document_id("document_id"))

    @classmethod
    def _of(cls, changes: DataFrame, target: Column) -> Self:
        validation_error = (
            when(col("op") == "create", first_missing_reason(["country_name", "year"]))
            .when(target.isNull(), "missing_or_malformed_id")
            .when(
                (col("op") == "update") & coalesce(*PATCHABLE_MEASURES).isNull(),
                "empty_update",
            )
        )
        return cls(
            changes.withColumnRenamed(REQUEST_IMF_RATE, STORED_IMF_RATE).withColumns(
                {
                    "population": truncate_to_long(col("population")),
                    "currency": coalesce("currency", lit(DEFAULT_CURRENCY)),
                    "target": target,
                    "flaw": validation_error,
                }
            )
        )

    def creates(self) -> DataFrame:
        """Return valid creates, including redeliveries, with the lowercase country name as ``name_key``."""
        return self.rows.where("op = 'create' AND flaw IS NULL").selectExpr(
            "seq",
            "lower(country_name) AS name_key",
            "country_name",
            "currency",
            "year",
            *MEASURES,
        )

    def edits(self) -> DataFrame:
        """Return valid updates and deletes, including redeliveries, as input for ``compact_edits``."""
        return self.rows.where("op != 'create' AND flaw IS NULL").selectExpr(
            "seq",
            "op",
            "target",
            "IF(op = 'delete', seq, NULL) AS deleted_at",
            *[
                f"IF(op = 'update', {name}, NULL) AS sent_{name}"
                for name in PATCHABLE_MEASURES
            ],
            *[
                f"IF(op = 'update' AND {name} IS NOT NULL, seq, NULL) AS seq_{name}"
                for name in PATCHABLE_MEASURES
            ],
        )

    def invalid(self) -> DataFrame:
        """Return ``seq``, ``op``, ``outcome`` and ``reason`` for changes that fail validation."""
        invalid_rows = self.rows.where("flaw IS NOT NULL")
        return invalid_rows.selectExpr(
            "seq", "op", "'invalid' AS outcome", "flaw AS reason"
        ).distinct()

    def not_found(self, matched_edits: DataFrame) -> DataFrame:
        """Return edits whose target is unknown or already deleted, with the same columns as ``invalid``.

        ``matched_edits`` contains the net edits whose targets exist in the store.
        """
        edits = self.edits().select("seq", "op", "target").distinct()
        targets = matched_edits.select(
            "target", "deleted_at", lit(True).alias("stored")
        )
        return (
            salted_join(edits, targets, ["target"], "seq", "left")
            .where("stored IS NULL OR seq > deleted_at")
            .selectExpr(
                "seq",
                "op",
                "'not_found' AS outcome",
                "IF(stored, 'already_deleted', 'unknown_id') AS reason",
            )
        )

    def edit_outcomes(self, stored_values: DataFrame) -> DataFrame:
        """Return ``seq``, ``op`` and ``outcome`` for each valid edit, as if applied in ``seq`` order.

        ``stored_values`` contains each existing ``target``, its patchable measures, and a
        ``holds_rates`` flag indicating whether its rates can be updated.
        """
        update_columns = [f"sent_{name}" for name in PATCHABLE_MEASURES]
        edits = self.edits().select(
            "seq", "op", "target", "deleted_at", *update_columns
        )
        outcome = (
            when(isnull("holds_rates") | isnotnull("deleted_at_before"), "not_found")
            .when(col("op") == "delete", "deleted")
            .when(has_changed_value(), "updated")
            .otherwise("unchanged")
        )
        return (
            Series.of(edits.distinct(), ["target"], ["seq"], like=edits)
            .attach(stored_values, "left")
            .with_nearest(["deleted_at", *update_columns], ["before"])
            .with_columns(
                {
                    name: coalesce(f"sent_{name}_before", name)
                    for name in PATCHABLE_MEASURES
                }
            )
            .select("seq", "op", outcome.alias("outcome"))
        )
