"""Absorption probabilities for a Markov chain that ends in either success or failure.

The probabilities are the solution of a linear system. An estimate's error is bounded by the maximum
residual times the expected number of steps to absorption. The expected steps are therefore solved
for in the same joins and used to check convergence for every node. The bound holds regardless of
how long visitors stay in cycles.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shoptrail.operators.relaxation import iterate_solutions
from shoptrail.operators.skew import look_up
from shoptrail.sources.scratch import materialize, self_contained


@self_contained
def success_chances(moves: DataFrame, error: float = 0.001) -> DataFrame:
    """Return each ``node`` with its transition count ``moves`` and success probability ``chance``.

    The input ``moves`` holds the transition count (``weight``) from each ``source`` to a
    ``target``. A null target is absorbing, with ``success`` giving the outcome. An absorbing state
    must be reachable from every node. The probability is exactly 0 if success is unreachable, and
    otherwise accurate to the relative tolerance ``error``.
    """
    # Self-loops don't affect absorption probabilities, so only outgoing transitions are followed.
    nodes = materialize(
        moves.groupBy("source").agg(
            expr("sum(weight) AS moves"),
            expr("sum(if(source <=> target, 0, weight)) AS leaving"),
            expr("sum(if(target IS NULL AND success, weight, 0)) AS winning"),
        )
    )
    outgoing_edges = look_up(
        moves.filter("source != target"), nodes, "source", ["target"]
    )
    reversed_edges = outgoing_edges.select("target", "source", expr("weight / leaving"))
    constants = nodes.selectExpr(
        "source AS node", "winning / leaving AS won", "1 AS steps"
    )
    solutions = iterate_solutions(
        reversed_edges.toDF("source", "target", "factor"), constants
    )
    converged = next(state for state in solutions if _has_converged(state, error))
    return converged.join(nodes, expr("node = source")).selectExpr(
        "node", "moves", "least(won, 1) AS chance"
    )


def _has_converged(state: DataFrame, error: float) -> bool:
    """Check whether every estimate is within the relative tolerance ``error``.

    Nodes whose estimate and residual are both 0 are treated as unable to reach success.
    """
    prob_residual, steps_residual = state.selectExpr(
        "nvl(max(abs(won_0)), 0)", "max(steps_0)"
    ).first()
    if not prob_residual:
        return True
    if steps_residual >= 1:
        return False
    error_bound = prob_residual * col("steps") / (1 - steps_residual)
    nonzero_nodes = state.filter("won != 0 OR won_0 != 0")
    return nonzero_nodes.filter(
        error_bound > error * (col("won") - error_bound)
    ).isEmpty()
