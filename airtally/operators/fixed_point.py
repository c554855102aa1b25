"""Distributed solver for ``x = constant + links * x``, where ``links`` is a sparse matrix.

Plain fixed-point iteration converges slowly, so every few steps the solver finds the combination
of residuals with the minimum norm (reduced rank extrapolation, equivalent to restarted GMRES).
This costs a few dozen inner products and reduces the number of shuffles severalfold.
"""

import logging
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from airtally.functions.measures import sum_or_zero
from airtally.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_STEPS_PER_EXTRAPOLATION = 8
_RESIDUAL_COLS = [f"residual_{step}" for step in range(_STEPS_PER_EXTRAPOLATION + 1)]

# Nodes with more outgoing links than this are salted into multiple parts to avoid join skew.
_LINKS_PER_PART = 500_000

# Extrapolation has stalled if more than this fraction of the squared residual norm remains.
_STALL_RATIO = 0.99


def solve_fixed_point(
    constants: DataFrame,
    links: DataFrame,
    tolerance: float = 1e-9,
    max_steps: int = 5_000,
) -> DataFrame:
    """Solve for the ``value`` of each ``node`` such that no residual exceeds ``tolerance``.

    ``constants`` has a ``constant`` for each ``node``. Each link adds ``weight`` times the value of
    its ``node`` to its ``target``. The spectral radius of the link matrix must be below 1. Raises
    ``ArithmeticError`` if the values do not converge within ``max_steps``.
    """
    num_parts = ceil(count("*") / _LINKS_PER_PART).cast("int").alias("parts")
    nodes = materialize(
        constants.join(links.groupBy("node").agg(num_parts), "node", "left").fillna(
            1, ["parts"]
        )
    )
    routes = materialize(_build_routing_table(nodes, links))
    state = nodes.select(
        "node",
        "parts",
        lit(0.0).alias("value"),
        col("constant").alias(_RESIDUAL_COLS[0]),
    )

    step_aggregates = list(map(_step_aggregates, range(_STEPS_PER_EXTRAPOLATION)))
    metric_exprs = _convergence_metrics()
    extrapolating = True
    for steps in range(
        _STEPS_PER_EXTRAPOLATION, max_steps + 1, _STEPS_PER_EXTRAPOLATION
    ):
        for aggregates in step_aggregates:
            state = _propagate_step(state, routes, aggregates)
        state, metrics = materialize_with_metrics(state, **metric_exprs)
        gram = _build_gram_matrix(metrics["products"])
        max_residual = metrics["largest"] or 0.0
        log.debug("Largest residual after %d steps: %.3g", steps, max_residual)
        if max_residual <= tolerance:
            return _extrapolate_state(state, np.ones(_STEPS_PER_EXTRAPOLATION)).select(
                "node", "value"
            )
        weights, squared_norm = _solve_extrapolation_weights(gram)
        # Extrapolation can stall on a nonsymmetric matrix, but plain iteration always converges.
        extrapolating = extrapolating and squared_norm < _STALL_RATIO * gram[0, 0]
        state = _extrapolate_state(
            state, weights if extrapolating else np.ones(_STEPS_PER_EXTRAPOLATION)
        )
    raise ArithmeticError(f"the values did not settle within {max_steps} steps")


def _build_routing_table(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Salt the links by ``part`` and add a self-loop per node to carry its state forward.

    The self-loops let each step read the state only once, so the query plan grows linearly.
    """
    salted_links = links.join(nodes, "node").select(
        "node",
        pmod(F.hash("target"), "parts").alias("part"),
        "target",
        "weight",
        lit(False).alias("carries"),
    )
    self_loops = nodes.select("node", lit(0), "node", lit(0.0), lit(True))
    return salted_links.union(self_loops)


def _propagate_step(
    state: DataFrame, routes: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    return (
        state.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .join(routes, ["node", "part"])
        .groupBy(col("target").alias("node"))
        .agg(*aggregates)
    )


def _step_aggregates(step: int) -> list[Column]:
    """Build aggregates that keep node state and compute the next residual, ``links * residual``."""
    passthrough_cols = ["parts", "value", *_RESIDUAL_COLS[: step + 1]]
    return [
        *(
            F.max(when(col("carries"), col(name))).alias(name)
            for name in passthrough_cols
        ),
        F.sum(col("weight") * col(_RESIDUAL_COLS[step])).alias(
            _RESIDUAL_COLS[step + 1]
        ),
    ]


def _convergence_metrics() -> dict[str, Column]:
    pairs = combinations_with_replacement(map(col, _RESIDUAL_COLS), 2)
    return {
        "products": array(*(sum_or_zero(first * second) for first, second in pairs)),
        "largest": F.max(F.abs(_RESIDUAL_COLS[-1])),
    }


def _build_gram_matrix(upper_triangle: Sequence[float]) -> np.ndarray:
    if not np.isfinite(upper_triangle).all():
        raise ArithmeticError("the values grow without bound")
    gram = np.zeros((len(_RESIDUAL_COLS), len(_RESIDUAL_COLS)))
    gram[np.triu_indices_from(gram)] = upper_triangle
    return gram + np.triu(gram, 1).T


def _residual_coefficients(weights: np.ndarray) -> np.ndarray:
    """Return the new residual's coefficients after adding the weighted residuals to the values."""
    return np.append(1.0, weights) - np.append(weights, 0.0)


def _solve_extrapolation_weights(gram: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the weights that minimize the residual, and the residual's squared norm.

    Solving for a correction to plain iteration keeps this safe for ill-conditioned systems.
    """
    base_weights = np.ones(_STEPS_PER_EXTRAPOLATION)
    shape = (len(_RESIDUAL_COLS), _STEPS_PER_EXTRAPOLATION)
    jacobian = np.eye(*shape, k=-1) - np.eye(*shape)
    correction, *_ = np.linalg.lstsq(
        jacobian.T @ gram @ jacobian,
        -jacobian.T @ gram @ _residual_coefficients(base_weights),
        rcond=1e-13,
    )
    coeffs = _residual_coefficients(base_weights + correction)
    return base_weights + correction, coeffs @ gram @ coeffs


def _extrapolate_state(state: DataFrame, weights: np.ndarray) -> DataFrame:
    def combine_residuals(coeffs: np.ndarray) -> Column:
        return sum(
            col(name) * float(coeff) for name, coeff in zip(_RESIDUAL_COLS, coeffs)
        )

    return state.select(
        "node",
        "parts",
        (col("value") + combine_residuals(weights)).alias("value"),
        combine_residuals(_residual_coefficients(weights)).alias(_RESIDUAL_COLS[0]),
    )
