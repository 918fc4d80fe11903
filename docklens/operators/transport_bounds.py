"""Bound the optimality gap of a transport plan without solving the full problem.

Each supplier is assigned a dual price, and each receiver takes its minimum unit price including
transport cost. By weak duality, any such prices give a lower bound on the cost of all plans. They also
define a cut, which gives an upper bound on the flow: each edge starts at a high-priced supplier or ends
at a receiver with a low-priced supplier in range. The bounds are tight when the plan's transfers have
zero reduced cost, so prices are iteratively relaxed towards that, like distances in Bellman-Ford.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.columns import sum_or_zero
from docklens.functions.geo import SMALLEST_CUBE_M, cube, distance_m
from docklens.operators.proximity import OTHER_PREFIX, join_within
from docklens.runtime import reliable_checkpoint

# Candidate values of a delivered unit, as multiples of the radius. The true value is the unknown marginal cost,
# so prices are computed for several candidates, and each set is also evaluated capped at evenly spaced levels.
_UNIT_VALUES = (2, 4, 8, 32)
_NUM_LEVELS = 64
# Transfers only need to recover this fraction of their cost. Otherwise any suboptimality would lower prices indefinitely.
_EARNED_SHARE = 0.935
_STEPS_PER_CHECK, _CHECKS = 4, 25
# Stop early once two consecutive checks together have tightened the bounds by less than this factor.
_MIN_PROGRESS_RATIO = 1.005

_MARKET_KEYS = ["component", "worth"]


class Guarantee(NamedTuple):
    """Approximation ratios: at least ``units`` times the maximum flow, for at most ``cost`` times the minimum cost of the units moved."""

    units: float
    cost: float

    def meets(self, required: Guarantee) -> bool:
        """Return whether this guarantee is at least as strong as ``required``."""
        return self.units >= required.units and self.cost <= required.cost


def prove_guarantee(
    allocations_df: DataFrame,
    radius_m: float,
    required: Guarantee,
    points_per_task: int,
) -> Guarantee:
    """Compute a guarantee that holds for every ``component`` of a plan, stopping early once it meets ``required``.

    ``allocations_df`` is a plan as described in :mod:`docklens.operators.transport`, including unmatched units.
    Edges are pipelined from a join into an aggregation, and are never materialized or shuffled.
    """
    transfers_df = reliable_checkpoint(
        allocations_df.dropna().select(
            "component",
            "node",
            "other_node",
            "flow",
            distance_m("", OTHER_PREFIX).alias("distance_m"),
        )
    )
    suppliers_df, receivers_df = (
        reliable_checkpoint(_aggregate_endpoints(allocations_df, prefix))
        for prefix in ("", OTHER_PREFIX)
    )
    max_receivers_per_cube = (
        receivers_df.groupBy("component", cube(2 * radius_m + SMALLEST_CUBE_M))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    num_salts = (max_receivers_per_cube or 0) // points_per_task + 1

    def join_within_salted(
        left_df: DataFrame, right_df: DataFrame, on: list[str]
    ) -> DataFrame:
        salted_df = left_df.withColumn(
            "slice", F.pmod(F.hash("node"), F.lit(num_salts))
        )
        replicated_df = right_df.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        return join_within(salted_df, replicated_df, radius_m, [*on, "slice"])

    reachable_suppliers_df = (
        join_within_salted(receivers_df, suppliers_df, ["component"])
        .selectExpr("component", "other_node AS node")
        .distinct()
    )
    unit_value = F.explode(
        F.lit([float(multiple * radius_m) for multiple in _UNIT_VALUES])
    )
    supplier_prices_df = suppliers_df.join(
        reachable_suppliers_df, ["component", "node"]
    ).withColumn("worth", unit_value)
    supplier_prices_df = reliable_checkpoint(
        supplier_prices_df.withColumn(
            "price", F.when(F.col("has_left_over"), 0.0).otherwise(F.col("worth"))
        )
    )
    receiver_values_df = receivers_df.withColumn("worth", unit_value)

    best_guarantees = [Guarantee(0.0, math.inf)] * 2
    price_sums = [math.inf]
    for step in range(1, _STEPS_PER_CHECK * _CHECKS + 1):
        receiver_prices_df = _min_receiver_prices(
            join_within_salted(receiver_values_df, supplier_prices_df, _MARKET_KEYS)
        )
        if step % _STEPS_PER_CHECK == 0:
            receiver_prices_df = reliable_checkpoint(receiver_prices_df)
            proven = _compute_guarantee(
                supplier_prices_df, receiver_prices_df, transfers_df
            )
            best_guarantees.append(
                Guarantee(
                    max(best_guarantees[-1].units, proven.units),
                    min(best_guarantees[-1].cost, proven.cost),
                )
            )
            price_sums.append(
                supplier_prices_df.agg(sum_or_zero(F.col("price"))).first()[0]
            )
            if (
                best_guarantees[-1].meets(required)
                or _has_stalled(best_guarantees[-3], best_guarantees[-1])
                or math.isclose(*price_sums[-2:])
            ):
                break
        supplier_prices_df = reliable_checkpoint(
            _lower_supplier_prices(supplier_prices_df, receiver_prices_df, transfers_df)
        )
    return best_guarantees[-1]


def _has_stalled(previous: Guarantee, current: Guarantee) -> bool:
    return (
        current.units <= _MIN_PROGRESS_RATIO * previous.units
        and _MIN_PROGRESS_RATIO * current.cost > previous.cost
    )


def _aggregate_endpoints(allocations_df: DataFrame, prefix: str) -> DataFrame:
    """Return the suppliers or receivers, as selected by the column ``prefix``, each with its total ``amount``."""
    point_cols = [F.col(prefix + name).alias(name) for name in ("node", "lat", "lon")]
    is_unmatched = F.expr("node IS NULL OR other_node IS NULL").alias("is_left_over")
    endpoints_df = allocations_df.select(
        "component", *point_cols, "flow", is_unmatched
    ).filter("node IS NOT NULL")
    return endpoints_df.groupBy("component", "node", "lat", "lon").agg(
        F.sum("flow").alias("amount"), F.some("is_left_over").alias("has_left_over")
    )


def _min_receiver_prices(edges_df: DataFrame) -> DataFrame:
    """Return each receiver's minimum in-range price, both with transport cost (``price``) and without (``cheapest``)."""
    return edges_df.groupBy(*_MARKET_KEYS, "node", "amount").agg(
        F.least(F.min(F.col("other_price") + F.col("distance_m")), "worth").alias(
            "price"
        ),
        F.min("other_price").alias("cheapest"),
    )


def _lower_supplier_prices(
    supplier_prices_df: DataFrame,
    receiver_prices_df: DataFrame,
    transfers_df: DataFrame,
) -> DataFrame:
    """Lower each supplier's price to the flow-weighted average of its receivers' prices, net of transport cost."""
    priced_transfers_df = receiver_prices_df.selectExpr(
        *_MARKET_KEYS, "node AS other_node", "price"
    ).join(transfers_df, ["component", "other_node"])
    net_price = F.greatest(
        F.col("price") - _EARNED_SHARE * F.col("distance_m"), F.lit(0.0)
    )
    candidate_prices_df = priced_transfers_df.groupBy(*_MARKET_KEYS, "node").agg(
        F.least(F.sum(F.col("flow") * net_price) / F.sum("flow"), F.min("price")).alias(
            "price"
        )
    )
    # A join would also work, but would square Spark's size estimate for the supplier prices in every iteration.
    combined_df = supplier_prices_df.unionByName(
        candidate_prices_df, allowMissingColumns=True
    )
    return combined_df.groupBy(*_MARKET_KEYS, "node").agg(
        *(F.min(name).alias(name) for name in ("lat", "lon", "amount", "price"))
    )


def _compute_guarantee(
    supplier_prices_df: DataFrame,
    receiver_prices_df: DataFrame,
    transfers_df: DataFrame,
) -> Guarantee:
    """Take each component's tightest bounds over all unit values and levels, and return the worst across components."""
    prices_df = supplier_prices_df.selectExpr(
        *_MARKET_KEYS, "true AS gives", "amount", "price", "price AS cheapest"
    ).unionByName(
        receiver_prices_df.selectExpr(
            *_MARKET_KEYS, "false AS gives", "amount", "price", "cheapest"
        )
    )
    levels_df = prices_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(_NUM_LEVELS)))
    )
    duals_df = (
        levels_df.withColumn("level", F.col("worth") * F.col("step") / _NUM_LEVELS)
        .groupBy(*_MARKET_KEYS, "level")
        .agg(
            F.expr(
                "sum(amount * if(gives, least(price, level), greatest(level - price, 0))) AS rent"
            ),
            F.expr("sum(if(gives = (cheapest >= level), amount, 0)) AS cut"),
        )
    )
    totals_df = transfers_df.groupBy("component").agg(
        sum_or_zero(F.col("flow")).alias("units"),
        sum_or_zero(F.col("flow") * F.col("distance_m")).alias("cost"),
    )
    bounds_df = (
        duals_df.join(totals_df, "component", "left")
        .fillna(0, ["units", "cost"])
        .groupBy("component", "units", "cost")
        .agg(
            F.min("cut").alias("most_units"),
            F.expr("max(level * units - rent) AS least_cost"),
        )
    )
    worst_ratios_df = bounds_df.selectExpr(
        "coalesce(min(try_divide(units, most_units)), 1)",
        "coalesce(max(if(cost = 0, 1, coalesce(try_divide(cost, least_cost), double('infinity')))), 1)",
    )
    return Guarantee(*worst_ratios_df.first())
