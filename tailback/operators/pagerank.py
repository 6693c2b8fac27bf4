"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.operators.joins import lookup_join
from tailback.workspace import materialize, release

DAMPING = 0.85
STEPS_PER_CHECK = 8
# Far more than any graph needs to converge to double precision at this damping factor.
MAX_CHECKS = 100


def _solve_inflow(transitions: DataFrame, tolerance: float) -> DataFrame:
    """Solve ``inflow(target) = sum of share * (1 + inflow(node))`` by fixed-point iteration.

    At the fixed point, the rank mass leaving the graph equals the mass added by the constant terms.
    Rescaling to that balance at each convergence check removes the slowest-decaying error term.
    """
    inflow = transitions.groupBy(F.col("target").alias("node")).agg(
        F.sum("share").alias("inflow")
    )
    # Encode each target's constant term as a self-loop, so an iteration is one join and one sum.
    constants = inflow.selectExpr(
        "node", "node AS target", "0D AS share", "inflow AS constant"
    )
    terms = materialize(
        constants.unionByName(transitions.withColumn("constant", F.lit(0.0)))
    )
    mass_balance = terms.groupBy("node").agg(
        F.sum("constant").alias("put_in"), (1 - F.sum("share")).alias("leak")
    )
    last_materialized = inflow
    for _ in range(MAX_CHECKS):
        previous = inflow.withColumnRenamed("inflow", "before")
        for _ in range(STEPS_PER_CHECK):
            inflow = (
                lookup_join(terms, inflow, ["node"], "inner")
                .groupBy(F.expr("target AS node"))
                .agg(F.expr("sum(constant + share * inflow) AS inflow"))
            )
        inflow = materialize(inflow)
        max_change, scale = (
            inflow.join(previous, "node")
            .join(mass_balance, "node")
            .selectExpr(
                "max(abs(inflow - before) / (1 + inflow))",
                "sum(put_in) / sum(leak * inflow)",
            )
            .first()
        )
        release(last_materialized)
        if max_change is None or max_change <= tolerance:
            release(terms)
            return inflow
        last_materialized = inflow
        inflow = inflow.withColumn("inflow", scale * F.col("inflow"))
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}")


def pagerank(nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Add a ``rank`` for each ``node`` from ``(source, target, weight)`` edges; ranks sum to 1.

    Teleportation and dangling nodes distribute rank uniformly, so they only scale the result. The
    iteration therefore gives every node a constant 1, processes only nodes with edges, needs no
    global sum between steps, and is normalised once at the end. It converges when no node's rank
    changes by more than the relative ``tolerance`` over several steps.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = (DAMPING * F.col("weight") / F.col("outgoing")).alias("share")
    transitions = lookup_join(edges, out_weights, ["source"]).select(
        F.expr("source AS node"), "target", share
    )

    score = 1 + F.coalesce("inflow", F.lit(0.0))
    scored = nodes.join(_solve_inflow(transitions, tolerance), "node", "left")
    total = scored.agg(F.sum(score)).first()[0]
    return scored.select(*nodes.columns, (score / F.lit(total)).alias("rank"))
