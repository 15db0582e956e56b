"""Sample sources to target weights, using only DataFrame functions and without sorting documents.

Each document has a deterministic hash. A source is repeated for as many full epochs as fit in its
target, and the remainder is sampled by hash threshold. The threshold comes from a histogram of
tokens per hash bucket: only the bucket in which the target is reached is refined, until it holds a
single hash. Sampling is monotonic in the budget, so each mix is a subset of every larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import SettingsError
from tillbook.llm.frames import attach, unique_column_name
from tillbook.llm.words import WORD_PATTERN
from tillbook.operators.lookup import materialize_for_join
from tillbook.operators.ordering import with_global_row_numbers
from tillbook.operators.stacking import union_by_name
from tillbook.storage.workspace import materialize, measure

_HASH_BITS = 60
_BUCKET_BITS = 10


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with null last."""
    sources = docs.select("source").distinct()
    numbered = with_global_row_numbers(sources, {"place": [F.asc_nulls_last("source")]})
    weight = F.get(
        F.array(*map(F.lit, map(float, weights))), (F.col("place") - 1) % len(weights)
    )
    return numbered.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan per source and budget: source_size, target, `epochs` and hash `threshold`."""

    thresholds: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def assign(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Add source_size, target and `copies` for `budget` (default: the plan's first budget).

        Only `doc_id` and `source` are required. Sources missing from the plan get zero copies.
        """
        plan_col = unique_column_name(docs, "found")
        output_columns = {
            "source_size": F.col(plan_col)["source_size"],
            "target": F.col(plan_col)["target"],
            "copies": self._copies(F.col(plan_col)),
        }
        return (
            self._attached(docs, plan_col, budget)
            .withColumns(output_columns)
            .drop(plan_col)
        )

    def take(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Return the sampled mix, with each row of `docs` emitted unchanged once per copy."""
        plan_col = unique_column_name(docs, "found")
        copy_col = unique_column_name(docs, "copy")
        copies = F.explode(F.array_repeat(F.lit(0), self._copies(F.col(plan_col))))
        return (
            self._attached(docs, plan_col, budget)
            .withColumn(copy_col, copies)
            .drop(plan_col, copy_col)
        )

    def _attached(
        self, docs: DataFrame, plan_col: str, budget: float | None
    ) -> DataFrame:
        budget = self.budgets[0] if budget is None else budget
        if budget not in self.budgets:
            raise SettingsError(
                f"The mix was planned for the budgets {self.budgets}, not {budget}"
            )
        budget_thresholds = self.thresholds.where(F.col("budget") == budget)
        return attach(docs, budget_thresholds, plan_col, {"source": F.col("source")})

    def _copies(self, plan: Column) -> Column:
        extra_copy = (_sampling_hash(self.seed) < plan["threshold"]).cast("int")
        return F.coalesce(plan["epochs"] + extra_copy, F.lit(0))


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Build a sampling plan from `doc_sizes` (doc_id, source, size) and `weights` (source, weight).

    A budget is a multiple of the total corpus size. It is allocated to sources by weight, capped
    at `max_epochs` times each source's size, and any excess is redistributed. Documents are never
    split, so a source misses its target by at most half a document. `doc_sizes` is scanned several
    times, so it should be materialized.

    A null source is treated as a regular source. Null or negative sizes and weights count as 0, as
    do missing weights, and multiple weights for one source are summed. Rows with the same source
    and id, including null, are sampled together.
    """
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise SettingsError("A mix needs a budget of 0 or more, and at least one epoch")
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    hashed_docs = doc_sizes.select(
        "source", size.alias("size"), _sampling_hash(seed).alias("draw")
    )
    weight = F.sum(F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    source_totals = attach(
        hashed_docs.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.groupBy("source").agg(weight.alias("weight")),
        "given",
        {"source": F.col("source")},
    )
    sources, metrics = measure(
        source_totals.selectExpr(
            "source", "source_size", "coalesce(given.weight, 0D) AS weight"
        ),
        size=F.sum("source_size"),
    )
    targets = union_by_name(
        _compute_token_targets(
            sources, budget * (metrics["size"] or 0), max_epochs
        ).withColumn("budget", F.lit(budget))
        for budget in budgets
    )
    join_keys = {"source": F.col("source"), "budget": F.col("budget")}
    joined = attach(
        targets, _compute_hash_thresholds(hashed_docs, targets), "cut", join_keys
    )
    thresholds = joined.selectExpr(
        *targets.columns, "coalesce(cut.threshold, 0L) AS threshold"
    )
    return MixPlan(materialize_for_join(thresholds), budgets, seed)


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _HASH_BITS)


def _compute_token_targets(
    sources: DataFrame, token_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate tokens by water-filling: raise tokens per weight until no new source is capped."""
    token_cap = (F.col("source_size") * max_epochs).cast("double")
    tokens_per_weight = 0.0
    while True:
        is_capped = token_cap <= F.col("weight") * tokens_per_weight
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, token_cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (token_budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            break
        tokens_per_weight = (token_budget - capped_tokens) / uncapped_weight
    targets = sources.select(
        "source",
        "source_size",
        F.least(token_cap, F.col("weight") * tokens_per_weight).alias("target"),
    )
    return targets.selectExpr(
        "*", "int(coalesce(try_divide(target, source_size), 0)) AS epochs"
    )


def _compute_hash_thresholds(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the exclusive hash threshold that samples each target's remainder after full epochs."""
    unresolved = targets.selectExpr(
        "source", "budget", "0L AS parent", "target - epochs * source_size AS wanted"
    ).where("wanted > 0")
    candidates = hashed_docs.where("size > 0")
    resolved = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        join_keys = {"source": F.col("source"), "parent": F.col("parent")}
        boundary_buckets = attach(
            _build_token_histogram(candidates, shift), unresolved, "aim", join_keys
        ).where("below < aim.wanted AND aim.wanted <= below + tokens")
        # Include the boundary document if it brings the source closer to its target.
        threshold_sql = "IF(low = high, low + int(aim.wanted - below >= tokens / 2), NULL) AS threshold"
        boundaries, metrics = measure(
            boundary_buckets.selectExpr(
                "source",
                "aim.budget",
                "bucket AS parent",
                "aim.wanted - below AS wanted",
                threshold_sql,
            ),
            unsettled=F.count_if(F.isnull("threshold")),
        )
        resolved.append(boundaries.where("threshold IS NOT NULL"))
        if not metrics["unsettled"]:
            break
        unresolved = boundaries.where("threshold IS NULL")
        buckets = materialize_for_join(unresolved.select("source", "parent").distinct())
        join_keys = {"source": F.col("source"), "parent": F.shiftright("draw", shift)}
        matched = attach(candidates, buckets, "boundary", join_keys).where(
            "boundary IS NOT NULL"
        )
        candidates = materialize(matched.drop("boundary"))
    return union_by_name(resolved).select("source", "budget", "threshold")


def _build_token_histogram(hashed_docs: DataFrame, shift: int) -> DataFrame:
    """Sum tokens per source and bucket, with `below` as the exclusive running sum per `parent`."""
    buckets = hashed_docs.groupBy(
        "source", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("tokens"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    return buckets.withColumn(
        "parent", F.shiftright("bucket", _BUCKET_BITS)
    ).selectExpr(
        "*",
        "sum(tokens) OVER (PARTITION BY source, parent ORDER BY bucket) - tokens AS below",
    )
