"""Repair future sale dates using the transaction id sequence.

Tills number their lines sequentially, so a future-dated row's date can be imputed from its donor:
the row with the nearest lower number. This is valid only if numbers increase with dates across the
whole table.

Neither the ordering check nor the repair needs a global sort. Numbers increase with dates if and
only if the daily number ranges are in date order and do not overlap. A row then belongs to the last
day whose range starts below its number. A single aggregate with one row per day supports both.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import id_number, parse_date
from tillbook.functions.text import Sql, literal, message
from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.ordering import with_greatest_before
from tillbook.storage.workspace import materialize
from tillbook.validation.rule import (
    FIX,
    NOT_REJECTED,
    RuleContext,
    Rule,
    RuleOutcome,
    as_delivered,
)

# Helper columns for future-dated rows: the inferred date, whether ids are out of date order (which
# prevents inference), and the id of the transaction that supplies the date.
INFERRED_DATE = "_inferred_date"
UNORDERED = "_unordered"
DONOR_ID = "_donor_id"

_LARGEST_NUMBER = 2**63 - 1
_CELLS_PER_DOUBLING = 256
_BUCKET_BITS = 10
_TRANSACTION_NUMBER = id_number("transaction_id")


@dataclass(frozen=True)
class RepairFutureDate(Rule):
    """Replace a future date with the donor's and flag the row, or reject it if inference fails."""

    as_of: date

    name = "date_in_future"
    description = (
        "A sale dated after the run date takes the date of the preceding id and is flagged. "
        "It is rejected if there is no such id or if ids are not in date order."
    )
    severity = FIX
    column = "sale_date"

    @property
    def is_future(self) -> Sql:
        return f"sale_date > {literal(self.as_of)}"

    def with_evidence(self, rows: DataFrame, context: RuleContext) -> DataFrame:
        return self.with_inferred_date(rows, context.population(self))

    def verdict(self) -> RuleOutcome:
        return RuleOutcome(
            reject=f"{self.is_future} AND {INFERRED_DATE} IS NULL",
            fix=self.is_future,
            flag=self.is_future,
            repairs={"sale_date": INFERRED_DATE},
        )

    def reason(self) -> Sql:
        return message(
            "future date, and %s so no date can be inferred",
            f"IF({UNORDERED}, 'transaction ids are not in date order', 'there is no earlier id')",
        )

    def explain_flags(self, flagged: DataFrame, context: RuleContext) -> DataFrame:
        template = (
            "future date %s replaced with %s, the date of the preceding transaction %s"
        )
        reason = message(
            template, "string(original_date)", "string(sale_date)", DONOR_ID
        )
        original_date = F.expr(parse_date(as_delivered("sale_date")))
        with_donor_df = self.with_donor_id(flagged, self._possible_donors(context))
        return with_donor_df.withColumn("original_date", original_date).withColumn(
            "reason", F.expr(reason)
        )

    def with_inferred_date(
        self, rows: DataFrame, population_df: DataFrame
    ) -> DataFrame:
        """Add `INFERRED_DATE` and `UNORDERED` to future-dated rows using donors in `population_df`."""
        # Treat an id without a number as 0, since neither can have a preceding number.
        lookup_number = F.expr(
            f"IF({self.is_future}, coalesce({_TRANSACTION_NUMBER}, 0), NULL)"
        )
        join_condition = F.expr(
            f"{_cell('_number')} = _cell AND _number > _above AND _number <= _upto"
        )
        return (
            rows.withColumn("_number", lookup_number)
            .join(
                F.broadcast(_build_number_ranges(self._donors(population_df))),
                join_condition,
                "left",
            )
            .drop("_number", "_cell", "_above", "_upto")
        )

    def with_donor_id(self, rows: DataFrame, population_df: DataFrame) -> DataFrame:
        """Add `DONOR_ID`, the id of the transaction with the nearest lower number.

        Ties are broken by latest day, then greatest id. Within each bucket of numbers, only the
        last donor before each target row and the last donor in the bucket can match. The others
        are dropped before any shuffle.
        """
        targets_df = materialize(
            rows.withColumn("_number", F.expr(_TRANSACTION_NUMBER))
        )
        bucket = F.shiftright("_number", _BUCKET_BITS).alias("stretch")
        buckets_df = materialize_for_join(
            targets_df.groupBy(bucket).agg(F.collect_set("_number").alias("asked"))
        )
        candidates_df = (
            self._donors(population_df)
            .selectExpr(
                "number AS _number", "struct(number, day, transaction_id) AS donor"
            )
            .withColumn("stretch", bucket)
            .join(buckets_df, "stretch", "left")
            .groupBy(
                "stretch", F.expr("array_min(filter(asked, one -> one > _number))")
            )
            .agg(F.max("donor").alias("donor"))
            .selectExpr("donor.number AS _number", "donor")
        )
        numbers_df = candidates_df.unionByName(
            targets_df.select("_number"), allowMissingColumns=True
        )
        donor_by_number_df = numbers_df.groupBy("_number").agg(
            F.max("donor").alias("donor")
        )
        donor_ids_df = with_greatest_before(
            donor_by_number_df, "_number", "donor", "before"
        ).selectExpr("_number", f"before.transaction_id AS {DONOR_ID}")
        return targets_df.join(donor_ids_df, "_number", "left").drop("_number")

    def _possible_donors(self, context: RuleContext) -> DataFrame:
        passed_df = context.passed(self) if context.passed else None
        if passed_df is not None and {"transaction_id", "sale_date"} <= set(
            passed_df.columns
        ):
            return passed_df
        return context.population(self)

    def _donors(self, population_df: DataFrame) -> DataFrame:
        """Return each row's id, `day` and `number`. `number` is null for ineligible donors."""
        return population_df.withColumn(
            "_number", F.expr(_TRANSACTION_NUMBER)
        ).selectExpr(
            "transaction_id",
            "sale_date AS day",
            f"IF({NOT_REJECTED} AND NOT {self.is_future}, _number, NULL) AS number",
        )


def _build_number_ranges(donors_df: DataFrame) -> DataFrame:
    """Build a lookup table from transaction number ranges `(_above, _upto]` to inferred dates.

    Each range is exploded into one row per log-scale bin (`_cell`) it overlaps, which turns the
    range join into an equi-join. The result size depends on the number of days, not the input row
    count: one row per day, plus 63 * 256 for the bins.
    """
    daily_ranges_df = donors_df.groupBy("day").agg(
        F.expr("min(number) AS low"), F.expr("max(number) AS high")
    )
    sorted_ranges_df = daily_ranges_df.where("low IS NOT NULL").selectExpr(
        "sort_array(collect_list(struct(low, day, high))) AS spans"
    )
    next_range = "get(spans, at + 1)"
    is_out_of_order = (
        f"(span, at) -> span.high > {next_range}.low OR span.day > {next_range}.day"
    )
    ranges_expr = f"""transform(sequence(-1, size(spans) - 1), at -> struct(
        coalesce(get(spans, at).low, -1) AS _above,
        coalesce({next_range}.low, {_LARGEST_NUMBER}) AS _upto,
        IF({UNORDERED}, NULL, get(spans, at).day) AS {INFERRED_DATE}
    ))"""
    return (
        sorted_ranges_df.withColumn(
            UNORDERED, F.expr(f"size(filter(spans, {is_out_of_order})) > 0")
        )
        .selectExpr(UNORDERED, f"inline({ranges_expr})")
        .where("_above < _upto")
        .selectExpr(
            "*", f"explode(sequence({_cell('_above + 1')}, {_cell('_upto')})) AS _cell"
        )
    )


def _cell(number: Sql) -> Sql:
    return f"floor(log2(double({number}) + 1) * {_CELLS_PER_DOUBLING})"
