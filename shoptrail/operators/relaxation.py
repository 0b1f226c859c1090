"""Iterative, join-based solver for the sparse linear system ``x = b + Ax``.

Each iteration checkpoints to the shared directory to truncate lineage, so query plans stay small
and losing an executor costs at most one iteration.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shoptrail.operators.skew import look_up, choose_partition_count
from shoptrail.sources.scratch import checkpoint, materialize, short_lived

_STEPS_PER_ITERATION = 10
# A high-degree node's edges are salted into groups of about this size to spread them across tasks.
_EDGES_PER_SALT = 256
# Edge rows are narrow, and larger tasks do more map-side aggregation before the shuffle.
_EDGES_PER_TASK = 4_000_000


def iterate_solutions(links: DataFrame, constants: DataFrame) -> Iterator[DataFrame]:
    """Yield successive approximations indefinitely, solving one system per column of constants.

    Each edge in ``links`` adds ``factor`` times its ``source`` value to its ``target`` value.
    ``constants`` must contain every ``node``. Each solution has the same columns, plus a residual
    ``<name>_0`` for each ``<name>``: the right-hand side minus the current estimate.
    """
    systems = [name for name in constants.columns if name != "node"]
    salt_counts = materialize(
        links.groupBy("source").agg(
            expr(f"ceil(count(*) / {_EDGES_PER_SALT}) AS lanes")
        )
    )
    moves = look_up(links, salt_counts, "source", ["target"]).selectExpr(
        "source", "pmod(xxhash64(target), lanes) AS lane", "target", "factor"
    )
    # Add a self-loop with a null factor to each node to carry its salt count (lanes) between steps.
    moves = materialize(moves.union(constants.selectExpr("node", "0", "node", "NULL")))
    state = constants.join(salt_counts, expr("node = source"), "left").selectExpr(
        "node",
        "nvl(lanes, 1) AS lanes",
        *(f"0D AS {name}" for name in systems),
        *(f"double({name}) AS {name}_0" for name in systems),
    )
    best_norms = dict.fromkeys(systems, np.inf)
    # Partition, sort and cache the edges once, so that each join shuffles only the residuals.
    num_partitions = choose_partition_count(
        moves.sparkSession, moves.count(), _EDGES_PER_TASK
    )
    sorted_edges = moves.repartition(
        num_partitions, "source", "lane"
    ).sortWithinPartitions("source", "lane")
    sorted_edges.persist()
    try:
        while True:
            propagated, columns = _propagate_residuals(sorted_edges, state, systems), []
            for name in systems:
                estimate, residual, best_norms[name] = _extrapolate(
                    propagated, name, best_norms[name]
                )
                columns += [f"{estimate} AS {name}", f"{residual} AS {name}_0"]
            state = propagated.selectExpr("node", "lanes", *columns)
            yield state
    finally:
        sorted_edges.unpersist()


def _propagate_residuals(
    moves: DataFrame, state: DataFrame, systems: Sequence[str]
) -> DataFrame:
    """Add each system's residual after every propagation step to the state as ``<name>_<step>``.

    Each step depends only on the previous one, so steps are materialized separately and combined
    at the end.
    """
    residuals = state.selectExpr("node", "lanes", *(f"{n}_0 AS {n}" for n in systems))
    step_results = []
    steps = range(1, _STEPS_PER_ITERATION + 1)
    pivot_exprs = (
        f"max(if(_step = {k}, {n}, NULL)) AS {n}_{k}" for k in steps for n in systems
    )
    with short_lived(state.sparkSession):
        for step in steps:
            residuals = materialize(_step(moves, residuals, systems))
            step_results.append(
                residuals.selectExpr("node", f"{step} AS _step", *systems)
            )
        by_node = (
            reduce(DataFrame.union, step_results).repartition("node").groupBy("node")
        )
        return checkpoint(
            state.join(by_node.agg(*map(expr, pivot_exprs)).hint("merge"), "node")
        )


def _step(moves: DataFrame, residuals: DataFrame, systems: Sequence[str]) -> DataFrame:
    """Propagate each system's residual along the edges and sum the contributions per target."""
    weighted_sums = (f"sum(nvl(factor, 0) * {name}) AS {name}" for name in systems)
    salt_expr = "explode(sequence(0, lanes - 1)) AS lane"
    return (
        residuals.selectExpr("node AS source", salt_expr, "lanes", *systems)
        .join(moves.hint("merge"), ["source", "lane"])
        .groupBy(col("target").alias("node"))
        .agg(
            *map(
                expr, ("max(if(factor IS NULL, lanes, NULL)) AS lanes", *weighted_sums)
            )
        )
    )


def _extrapolate(
    propagated: DataFrame, name: str, best_norm: float
) -> tuple[str, str, float]:
    """Return SQL for a system's next estimate and residual, plus the updated ``best_norm``.

    Fixed-point iteration adds the residuals of all steps to the estimate. Weighting them by least
    squares (GMRES; Saad and Schultz, 1986) converges in far fewer steps, but can stagnate. The
    GMRES update is therefore used only if its residual L1 norm is below both the fixed-point norm
    and 99% of ``best_norm``, the lowest norm of any previously accepted GMRES update.
    """
    residuals = [f"{name}_{step}" for step in range(_STEPS_PER_ITERATION + 1)]
    terms = [
        *(f"({before} - {after})" for before, after in pairwise(residuals)),
        residuals[0],
    ]
    dot_products = (
        f"nvl(sum({a} * {b}), 0)" for a, b in combinations_with_replacement(terms, 2)
    )
    gram = np.zeros((len(terms), len(terms)))
    gram[np.triu_indices(len(terms))] = propagated.selectExpr(*dot_products).first()
    gram += np.triu(gram, 1).T
    # The terms shrink with each step, so normalize them or the fit would ignore the later ones.
    norms = np.sqrt(np.diag(gram)[:-1]).clip(min=1e-150)
    scaled_gram = gram[:-1, :-1] / np.outer(norms, norms)
    gmres_weights = (
        np.linalg.lstsq(scaled_gram, gram[:-1, -1] / norms, rcond=1e-14)[0] / norms
    )

    def build_update_sql(weights: np.ndarray) -> tuple[str, str]:
        estimate_terms = (
            f" + {weight:.17e} * {column}" for weight, column in zip(weights, residuals)
        )
        residual_terms = (
            f" - {weight:.17e} * {term}" for weight, term in zip(weights, terms)
        )
        return name + "".join(estimate_terms), residuals[0] + "".join(residual_terms)

    updates = [
        build_update_sql(np.ones(_STEPS_PER_ITERATION)),
        build_update_sql(gmres_weights),
    ]
    fixed_point_norm, gmres_norm = propagated.selectExpr(
        *(f"nvl(sum(abs({residual})), 0)" for _, residual in updates)
    ).first()
    return (
        (*updates[1], gmres_norm)
        if gmres_norm < min(fixed_point_norm, 0.99 * best_norm)
        else (*updates[0], best_norm)
    )
