"""Success probabilities of an absorbing Markov chain, with row counts proportional to the number of transitions.

States are first eliminated for as long as that adds no transitions. This solves paths, cycles and trees exactly,
however long a walk stays in them. The remaining core is solved iteratively, with one sparse join per step. The success
rate of unabsorbed walks lies between the minimum and maximum, over all states, of the success rate of walks absorbed in
the last step. This gives each state lower and upper bounds, which converge once the chain mixes, long before all walks
are absorbed.

Only a core with several nearly closed subsets of states needs as many iterations as the walks have steps. If such a
core is small, its transition matrix is squared repeatedly to double the step length.
"""

from collections.abc import Generator
from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.functions.logic import sums
from shoptrail.operators.graphs.adjacency import stored_adjacency
from shoptrail.operators.joins import lookup_join
from shoptrail.storage.scratch import MaterializeFn, materialize, scratch_tables

# Number of steps chained into one query plan before the result is materialized and checked for convergence.
STEPS_PER_CHECK = 6

# Start squaring the transition matrix after PATIENT_CHECKS failed convergence checks, and continue while the core has
# at most MAX_TWO_HOP_PATHS two-hop paths.
PATIENT_CHECKS = 8
MAX_TWO_HOP_PATHS = 20_000_000

# Probability that a walk stays in place for a step (a lazy random walk). This prevents oscillation in periodic chains
# without changing the absorption probabilities.
_SELF_LOOP_PROBABILITY = 0.2


def _is_terminal() -> Column:
    return isnull("target")


def _normalize_transitions(transitions: DataFrame) -> DataFrame:
    """Normalize each source's weights to sum to 1, using the precomputed ``total`` column."""
    return transitions.withColumns(
        {name: col(name) / col("total") for name in ("weight", "wins")}
    ).drop("total")


def _scale_weights(transitions: DataFrame, target_sum: float) -> DataFrame:
    """Scale each source's weights to sum to ``target_sum``."""
    totals = transitions.groupBy("source").agg(
        (F.sum("weight") / target_sum).alias("total")
    )
    return _normalize_transitions(lookup_join(transitions, totals, ["source"]))


def _compose_transitions(transitions: DataFrame, next_hops: DataFrame) -> DataFrame:
    """Replace each transition into a source of ``next_hops`` with that source's outgoing transitions.

    ``next_hops`` must be normalized. Self-loops are dropped because they only delay absorption.
    """
    joined = lookup_join(
        transitions,
        next_hops.toDF("target", "next", "share", "winning_share"),
        ["target"],
        "left",
    )
    weight = col("weight")
    has_next_hop = isnotnull("share")
    rerouted = joined.select(
        "source",
        when(has_next_hop, col("next")).otherwise(col("target")).alias("target"),
        coalesce(weight * col("share"), weight).alias("weight"),
        coalesce(weight * col("winning_share"), "wins").alias("wins"),
    )
    without_self_loops = rerouted.where(~col("source").eqNullSafe(col("target")))
    return without_self_loops.groupBy("source", "target").agg(*sums("weight", "wins"))


def _elimination_candidates(transitions: DataFrame) -> DataFrame:
    """Return the states that can be eliminated without adding transitions, with their ``total`` outgoing weight."""
    endpoint_cols = posexplode(array("source", "target")).alias("side", "source")
    endpoints = transitions.select(
        endpoint_cols, "weight", (~_is_terminal()).alias("is_edge")
    ).dropna()
    out_deg, in_deg = (
        count_if(col("is_edge") & (col("side") == side)) for side in (0, 1)
    )
    total = F.sum(when(col("side") == 0, col("weight")))
    return (
        endpoints.groupBy("source")
        .agg(when(in_deg * out_deg <= in_deg + out_deg, total).alias("total"))
        .dropna()
    )


def _select_independent_set(
    candidates: DataFrame, transitions: DataFrame, seed: int
) -> DataFrame:
    """Select the candidates whose hash priority is lower than that of every adjacent candidate."""
    conflicts = lookup_join(
        transitions, candidates.select("source"), ["source"], "left_semi"
    )
    conflicts = lookup_join(
        conflicts,
        candidates.select(col("source").alias("target")),
        ["target"],
        "left_semi",
    )
    priorities = (
        struct(xxhash64(side, lit(seed)), col(side).alias("source"))
        for side in ("source", "target")
    )
    deferred = conflicts.select(greatest(*priorities)["source"], lit(0.0))
    return (
        candidates.union(deferred)
        .groupBy("source")
        .agg(F.min("total").alias("total"))
        .where(col("total") > 0)
    )


def _iterate_walk_probabilities(
    core: DataFrame, keep: MaterializeFn
) -> Generator[DataFrame, None, None]:
    """Yield the walk probabilities for each source after every ``STEPS_PER_CHECK`` steps.

    The columns give the probability that a walk has succeeded so far (``won``), is not yet absorbed (``going``),
    was absorbed in the last step (``just_ended``) or succeeded in the last step (``just_won``).
    """
    scaled = _scale_weights(core, 1 - _SELF_LOOP_PROBABILITY)
    transitions = keep(
        scaled.union(
            core.select("source")
            .distinct()
            .select("source", "source", lit(_SELF_LOOP_PROBABILITY), lit(0.0))
        )
    )
    weight = col("weight")
    step_success = F.sum("wins")
    unabsorbed, absorbed = (
        F.sum(when(cond, weight).otherwise(0))
        for cond in (~_is_terminal(), _is_terminal())
    )
    first_step = transitions.groupBy("source").agg(
        step_success, unabsorbed, absorbed, step_success
    )
    probs = first_step.toDF("source", "won", "going", "just_ended", "just_won")
    later_success, *other_aggs = (
        F.sum(weight * col(name)) for name in probs.columns[1:]
    )
    with stored_adjacency(transitions, "target") as adjacency:
        while True:
            for _ in range(STEPS_PER_CHECK):
                joined = adjacency.join(
                    probs.withColumnRenamed("source", "target"), "left"
                )
                probs = (
                    joined.groupBy("source")
                    .agg(step_success + later_success, *other_aggs)
                    .toDF(*probs.columns)
                )
            yield (probs := keep(probs))


def _to_terminal_transitions(states: DataFrame, success_prob: Column) -> DataFrame:
    transitions = states.select(
        "source", lit(None).cast("long"), lit(1.0), success_prob
    )
    return transitions.toDF("source", "target", "weight", "wins")


def _count_two_hop_paths(transitions: DataFrame) -> int:
    in_degrees, out_degrees = (
        transitions.groupBy(col(side).alias("state")).agg(count("*").alias(side))
        for side in ("target", "source")
    )
    return (
        in_degrees.join(out_degrees, "state")
        .agg(F.sum(col("target") * col("source")))
        .first()[0]
        or 0
    )


def _solve_iteratively(
    core: DataFrame, tolerance: float, square_after: int, keep: MaterializeFn
) -> DataFrame:
    """Return one terminal transition per state, with ``wins`` set to the midpoint of its probability bounds.

    States that cannot succeed would pin the lower bound at 0. Once identified, they are removed and iteration restarts.
    """
    success = col("won")
    unabsorbed = col("going")
    rate = try_divide("just_won", "just_ended")
    is_viable, prev_n_viable = success > 0, None
    bound_aggs = list(
        map(
            zeroifnull,
            (F.min(rate), F.max(rate), F.max(try_divide(unabsorbed, success))),
        )
    )
    with closing(_iterate_walk_probabilities(core, keep)) as iterations:
        for check, probs in enumerate(iterations, 1):
            n_states, n_viable, low, high, max_ratio = probs.agg(
                count("*"), count_if(is_viable), *bound_aggs
            ).first()
            if n_viable == n_states and (high - low) * max_ratio <= tolerance * (
                1 + low * max_ratio
            ):
                return _to_terminal_transitions(
                    probs, success + unabsorbed * (low + high) / 2
                )
            if prev_n_viable == n_viable < n_states:
                failed = _to_terminal_transitions(probs.where(~is_viable), lit(0.0))
                remaining = keep(
                    _compose_transitions(
                        lookup_join(
                            core, failed.select("source"), ["source"], "left_anti"
                        ),
                        failed,
                    )
                )
                return failed.union(
                    _solve_iteratively(remaining, tolerance, square_after, keep)
                )
            if (
                check == square_after
                and _count_two_hop_paths(core) <= MAX_TWO_HOP_PATHS
            ):
                return _solve_iteratively(
                    keep(_compose_transitions(core, _scale_weights(core, 1))),
                    tolerance,
                    1 + (n_viable < n_states),
                    keep,
                )
            prev_n_viable = n_viable


def success_probabilities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Compute the probability (``chance``) that a walk from each ``node`` eventually succeeds, within a relative
    ``tolerance``. The result is exactly 0 where success is unreachable.

    A walk moves from ``source`` to a different state, ``target``, with probability proportional to a positive
    ``weight``. A null target marks a terminal transition, where ``wins`` is the portion of the weight that counts as
    success. All other transitions have ``wins`` of 0. Every walk must terminate.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(
            edges.select(
                "source",
                "target",
                col("weight").cast("double"),
                col("wins").cast("double"),
            )
        )
        rounds = []
        while not (candidates := checkpoint(_elimination_candidates(edges))).isEmpty():
            marked = checkpoint(
                lookup_join(
                    edges,
                    _select_independent_set(candidates, edges, len(rounds)),
                    ["source"],
                    "left",
                )
            )
            rounds.append(_normalize_transitions(marked.where(isnotnull("total"))))
            edges = checkpoint(
                _compose_transitions(marked.where(isnull("total")), rounds[-1])
            )

        solved = (
            edges
            if edges.isEmpty()
            else _solve_iteratively(edges, tolerance, PATIENT_CHECKS, checkpoint)
        )
        for eliminated in reversed(rounds):
            solved = solved.union(checkpoint(_compose_transitions(eliminated, solved)))
        return materialize(
            solved.select(
                col("source").alias("node"), least("wins", lit(1.0)).alias("chance")
            )
        )
