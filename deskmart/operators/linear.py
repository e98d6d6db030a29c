"""Solver for sparse linear systems x = c + Wx, such as those from absorbing Markov chains.

Uses the generalised conjugate residual method (Eisenstat, Elman and Schultz, 1983). Each iteration
multiplies the residual by the matrix (one join), then minimises the residual over the current and
stored search directions. Tight cycles, which make plain fixed-point iteration converge very slowly,
add few iterations. All vectors are columns of one DataFrame; only aggregates reach the driver.
"""

from pyspark.sql import DataFrame

from deskmart.operators.combine import aggregate, derive
from deskmart.session import materialize

_HISTORY_SIZE = 30

# An equation has converged when its residual is close to the floating-point rounding error of its value.
_IS_CONVERGED = "abs(residual) <= 1e-12 * greatest(abs(value), 1)"
_RESIDUAL_DOT_PRODUCT = "sum(visits * image * residual)"


def solve_fixed_point(unknowns: DataFrame, terms: DataFrame) -> DataFrame:
    """Solve `value[name] = constant + sum(weight * value[other])` and return `name`, `value`.

    `unknowns` has `name`, `constant` and `visits`. `terms` has `name`, `other` and `weight`, one row
    per pair; an `other` missing from `unknowns` is treated as 0.

    Residuals are weighted by `visits`. If each `weight` is a transition count divided by a visit
    count, every iteration reduces the residual by at least a constant factor. There is therefore
    no iteration limit: the solver runs until every equation has converged.
    """
    terms = materialize(terms)
    empty_array = "cast(array() AS array<double>)"
    state = derive(
        unknowns,
        value="0D",
        residual="double(constant)",
        directions=empty_array,
        images=empty_array,
    )
    history_len = 0
    while True:
        state = materialize(_with_image_of_residual(state, terms))
        dot_products = (
            f"sum(visits * image * images[{i}])" for i in range(history_len)
        )
        num_unconverged, expected_dot, *coefficients = state.selectExpr(
            f"count_if(NOT {_IS_CONVERGED})", _RESIDUAL_DOT_PRODUCT, *dot_products
        ).first()
        if not num_unconverged:
            return state.select("name", "value")

        state = derive(
            state,
            direction=_subtract_projections("residual", "directions", coefficients),
            image=_subtract_projections("image", "images", coefficients),
        )
        norm, residual_dot = state.selectExpr(
            "sqrt(sum(visits * image * image))", _RESIDUAL_DOT_PRODUCT
        ).first()
        if history_len and abs(residual_dot - expected_dot) > abs(expected_dot) / 2:
            # The dot products differ only by rounding error. Once it dominates, the stored directions
            # stall convergence, so restart without them.
            history_len = 0
            continue
        step_size = residual_dot / norm**2
        history_len = min(history_len + 1, _HISTORY_SIZE)
        state = derive(
            state,
            value=f"value + {step_size}D * direction",
            residual=f"residual - {step_size}D * image",
            directions=f"slice(array_prepend(directions, direction / {norm}D), 1, {history_len})",
            images=f"slice(array_prepend(images, image / {norm}D), 1, {history_len})",
        ).drop("direction", "image")


def _with_image_of_residual(state: DataFrame, terms: DataFrame) -> DataFrame:
    joined = terms.join(
        state.selectExpr("name AS other", "residual AS passed"), "other"
    )
    weighted_sums = aggregate(joined, ["name"], received="sum(weight * passed)")
    return derive(
        state.join(weighted_sums, "name", "left"),
        image="residual - coalesce(received, 0)",
    ).drop("received")


def _subtract_projections(
    vector_col: str, basis_col: str, coefficients: list[float]
) -> str:
    return vector_col + "".join(
        f" - {coefficient}D * {basis_col}[{i}]"
        for i, coefficient in enumerate(coefficients)
    )
