"""Workstation speed estimates, controlling for each workstation's task mix.

ln(seconds) is modelled as a task effect plus a workstation effect b, with an L2 penalty on b.
With the task effects eliminated, b solves (D - S) b = excess. D is diagonal and holds each workstation's
erasure count plus one, S measures task overlap between workstations, and `excess` is a workstation's
total log duration above its task means.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.operators.salting import (
    SALT,
    aggregate_salted_groups,
    held_in_place,
    join_salted_groups,
    add_salt,
    with_group_totals,
)
from wipeledger.session import materialize
from wipeledger.sources.archive import get_timed_passes
from wipeledger.sources.tables import load

STATION_COLUMN = "r_workstation"
TASK_COLUMNS = ["model", "erasure_standard_name", "target_capacity"]
TOLERANCE = 1e-10


def estimate_station_effects(passes: DataFrame) -> DataFrame:
    """Return each workstation's `erasures` count and `time_factor` (above 1 means slower than usual)."""
    erasure_count = F.sum("erasures")
    totals = passes.groupBy(STATION_COLUMN, F.struct(*TASK_COLUMNS).alias("task")).agg(
        F.count("*").alias("erasures"), F.sum(F.ln("seconds")).alias("log_time")
    )
    task_aggregates = erasure_count.alias("task_size"), (
        F.sum("log_time") / erasure_count
    ).alias("task_mean")
    station_tasks = materialize(
        add_salt(
            with_group_totals(
                materialize(totals),
                "task",
                *task_aggregates,
                spread_by=[STATION_COLUMN],
            ),
            ["task"],
        )
    )
    excess = F.sum(F.col("log_time") - F.col("erasures") * F.col("task_mean"))
    stations = aggregate_salted_groups(
        station_tasks,
        STATION_COLUMN,
        erasure_count.alias("erasures"),
        excess.alias("residual"),
    )
    weights = station_tasks.select(
        STATION_COLUMN,
        SALT,
        "task",
        (F.col("erasures") / F.sqrt("task_size")).alias("weight"),
    )
    with held_in_place(weights, STATION_COLUMN) as by_station, held_in_place(
        add_salt(weights, [STATION_COLUMN]), "task"
    ) as by_task:
        solution = _solve_conjugate_gradient(
            partial(_with_matvec_product, by_station, by_task), stations
        )
    return solution.select(
        STATION_COLUMN, "erasures", F.exp("effect").alias("time_factor")
    )


def _solve_conjugate_gradient(
    matvec: Callable[[DataFrame], DataFrame], stations: DataFrame
) -> DataFrame:
    """Run the conjugate gradient method, preconditioned by D, with each vector stored as a DataFrame column.

    Each iteration materializes one row per workstation. In exact arithmetic it needs at most one iteration per
    workstation, so `ArithmeticError` is raised if it takes many more.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    matvec_product = F.col("image")
    diagonal = F.col("erasures") + 1
    products = (
        direction * matvec_product,
        residual**2 / diagonal,
        residual * matvec_product / diagonal,
        matvec_product**2 / diagonal,
    )
    state = materialize(
        stations.withColumns({"effect": F.lit(0.0), "direction": residual / diagonal})
    )
    num_stations, error = state.agg(
        F.count("*"), F.zeroifnull(F.sum(products[1]))
    ).first()
    error_threshold = max(error, 1.0) * TOLERANCE**2
    for _ in range(2 * num_stations + 20):
        if error <= error_threshold:
            return state
        state = materialize(matvec(state))
        curvature, previous_error, cross_term, matvec_norm_sq = state.agg(
            *map(F.sum, products)
        ).first()
        step_size = previous_error / curvature if curvature else 0.0
        error = (
            previous_error - 2 * step_size * cross_term + step_size**2 * matvec_norm_sq
        )
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * matvec_product,
            }
        )
        state = state.withColumn(
            "direction", residual / diagonal + error / (previous_error or 1) * direction
        )
    raise ArithmeticError(
        f"The workstation effects did not converge; the squared error is still {error}"
    )


def _with_matvec_product(
    by_station: DataFrame, by_task: DataFrame, state: DataFrame
) -> DataFrame:
    """Add `image` = (D - S) * `direction`, without forming S or shuffling either copy of the weights."""
    with_directions = add_salt(
        join_salted_groups(
            by_station, state.select(STATION_COLUMN, SALT, "direction"), STATION_COLUMN
        ),
        [STATION_COLUMN],
    )
    task_shifts = aggregate_salted_groups(
        with_directions,
        "task",
        F.sum(F.col("weight") * F.col("direction")).alias("shift"),
    )
    with_shifts = join_salted_groups(by_task, task_shifts, "task")
    diagonal_terms = state.withColumn(
        "image", (F.col("erasures") + 1) * F.col("direction")
    )
    overlap_terms = with_shifts.select(
        STATION_COLUMN, (-F.col("weight") * F.col("shift")).alias("image")
    )
    # Union and aggregate: a self-join of the state would square the plan's size estimate on every iteration.
    terms = diagonal_terms.unionByName(overlap_terms, allowMissingColumns=True)
    passthrough_columns = [
        F.any_value(name, True).alias(name)
        for name in diagonal_terms.drop(STATION_COLUMN, "image").columns
    ]
    return terms.groupBy(STATION_COLUMN).agg(
        *passthrough_columns, F.sum("image").alias("image")
    )


def station_speed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare workstation speeds, controlling for differences in workload.

    Returns one row per workstation. A `time_factor` of 1.2 means it takes 20 percent longer than usual for the
    same model, standard and capacity.
    """
    passes = get_timed_passes(
        load(spark, data_dir, "erasure_records"), STATION_COLUMN, *TASK_COLUMNS
    )
    return estimate_station_effects(
        passes.filter(F.isnotnull(STATION_COLUMN) & (F.col("seconds") > 0))
    )
