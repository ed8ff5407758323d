"""Category transition probabilities, Markov chain forecasts and domain PageRank."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.frames import broadcast_if_small
from sessionflow.operators.sessions import with_session_boundaries
from sessionflow.operators.timeline import with_context
from sessionflow.scratch import materialize
from sessionflow.settings import Timeline

_STEPS_PER_CYCLE = 10
# Outgoing edges of high-degree domains are salted into shards of about this size to limit skew.
_EDGES_PER_SHARD = 1_000_000


def _count_category_pairs(visits: DataFrame, timeline: Timeline) -> DataFrame:
    """Count consecutive visits by category pair, including across session boundaries.

    Returns at most one row per timeline and transition matrix cell. ``from_category`` is null
    for a visit that has no categorized predecessor.
    """
    projected_visits = visits.select(*timeline.keys, "ts", "event_id", "category")
    return (
        with_context(projected_visits, timeline=timeline)
        .filter(F.col("category").isNotNull())
        .groupBy(
            *timeline.keys,
            F.col("previous.category").alias("from_category"),
            F.col("category").alias("to_category"),
        )
        .agg(F.count("*").alias("pair_count"), F.max("visit_no").alias("last_visit_no"))
    )


def category_transitions(
    visits: DataFrame, timeline: Timeline = Timeline()
) -> DataFrame:
    """Compute category transition probabilities, filling unobserved transitions with zero."""
    keys = timeline.keys
    counts_by_target = F.map_from_entries(
        F.collect_list(F.struct("to_category", "pair_count"))
    )
    return (
        _count_category_pairs(visits, timeline)
        .filter(F.col("from_category").isNotNull())
        .withColumn(
            "targets", F.collect_set("to_category").over(Window.partitionBy(*keys))
        )
        .groupBy(*keys, "from_category")
        .agg(
            F.first("targets").alias("targets"),
            counts_by_target.alias("counts"),
            F.sum("pair_count").alias("total"),
        )
        .withColumn("to_category", F.explode("targets"))
        .withColumn("pair_count", F.zeroifnull(F.col("counts")[F.col("to_category")]))
        .withColumn("probability", F.col("pair_count") / F.col("total"))
        .drop("targets", "counts", "total")
    )


def category_flow_forecast(
    visits: DataFrame, timeline: Timeline = Timeline(), steps: int = 10
) -> DataFrame:
    """Forecast categories with a Markov chain per timeline, starting from its last category.

    Returns one row per step and category with a nonzero probability. A category with no
    outgoing transitions is an absorbing state.
    """
    keys = timeline.keys
    timeline_window = Window.partitionBy(*keys)
    outgoing_count = F.sum("pair_count").over(
        Window.partitionBy(*keys, "from_category")
    )
    transitions = (
        _count_category_pairs(visits, timeline)
        .withColumns(
            {
                "states": F.sort_array(
                    F.collect_set("to_category").over(timeline_window)
                ),
                "ever_left": F.collect_set("from_category").over(timeline_window),
            }
        )
        .withColumn("chance", F.col("pair_count") / outgoing_count)
    )
    target = F.col("to_category")
    map_entry = F.when(
        F.col("from_category").isNotNull(), F.struct("from_category", "chance")
    )

    def get_transition_probability(state: Column) -> Column:
        is_absorbed = F.col("absorbs") & (state == target)
        return F.when(is_absorbed, 1.0).otherwise(
            F.coalesce(F.col("chances")[state], F.lit(0.0))
        )

    # Each row holds one matrix column: the probability of reaching the target from each state.
    matrix_columns = transitions.groupBy(*keys, target).agg(
        F.first("states").alias("states"),
        (~F.array_contains(F.first("ever_left"), target)).alias("absorbs"),
        F.max("last_visit_no").alias("last_visit_no"),
        F.map_from_entries(F.collect_list(map_entry)).alias("chances"),
    )
    chains = (
        matrix_columns.withColumn(
            "inflow", F.transform("states", get_transition_probability)
        )
        .groupBy(*keys)
        .agg(
            F.first("states").alias("states"),
            F.sort_array(F.collect_list(F.struct(target, "inflow")))["inflow"].alias(
                "matrix"
            ),
            F.max_by(target, "last_visit_no").alias("current"),
        )
    )

    def append_next_distribution(distributions: Column, _step: Column) -> Column:
        def compute_next_probability(matrix_column: Column) -> Column:
            products = F.zip_with(
                matrix_column, F.element_at(distributions, -1), lambda x, y: x * y
            )
            return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

        return F.array_append(
            distributions, F.transform("matrix", compute_next_probability)
        )

    initial = F.transform(
        "states", lambda state: (state == F.col("current")).cast("double")
    )
    distributions = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), F.array(initial), append_next_distribution
    )
    return (
        chains.select(
            *keys, "states", F.posexplode(distributions).alias("step_no", "shares")
        )
        .select(
            "*",
            F.inline(F.arrays_zip("states", "shares")).alias("category", "probability"),
        )
        .filter((F.col("step_no") > 0) & (F.col("probability") > 0))
        .drop("states", "shares")
    )


def domain_flow_rank(
    visits: DataFrame,
    timeline: Timeline = Timeline(),
    damping: float = 0.85,
    tolerance: float = 5e-10,
) -> DataFrame:
    """Compute PageRank over the transitions between different domains within sessions.

    The random walk follows an outgoing edge with probability ``damping``, and otherwise teleports
    to a random domain. The relative error of each ``score`` is at most twice ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    domain = F.col("domain")
    previous_domain = F.col("previous.domain")
    host = F.nullif(domain, F.lit("")).alias("domain")
    context = with_context(
        visits.select(*timeline.keys, "ts", "event_id", host), timeline=timeline
    )
    source = F.when(
        ~F.col("new_session") & (previous_domain != domain), previous_domain
    )
    transition_counts = materialize(
        with_session_boundaries(context, timeline)
        .filter(domain.isNotNull())
        .groupBy(source.alias("source"), domain.alias("target"))
        .agg(F.count_if(source.isNotNull()).alias("moves"))
    )
    zero = F.lit(0).cast("bigint")
    endpoints = F.stack(F.lit(2), "target", "moves", zero, "source", zero, "moves")
    num_shards = F.floor(F.count_if(F.col("outs") > 0) / _EDGES_PER_SHARD) + 1
    domains = materialize(
        transition_counts.select(endpoints.alias("domain", "ins", "outs"))
        .filter(domain.isNotNull())
        .groupBy(domain)
        .agg(
            F.sum("ins").alias("moves_in"),
            F.sum("outs").alias("moves_out"),
            num_shards.cast("int").alias("shards"),
        )
    )
    edges = transition_counts.join(domains, F.col("source") == domain).select(
        "domain",
        F.pmod(F.hash("target"), "shards").alias("shard"),
        "target",
        (damping * F.col("moves") / F.col("moves_out")).alias("chance"),
    )
    weights = _compute_expected_visits(
        domains.select("domain", "shards"), edges, tolerance
    )
    score = F.col("weight") / weights.agg(F.sum("weight")).scalar()
    return domains.join(weights.select("domain", score.alias("score")), "domain").drop(
        "shards"
    )


def _compute_expected_visits(
    domains: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    """Compute expected visits per domain before teleporting, starting one walk at each domain.

    Teleportation is uniform, so these weights are proportional to PageRank. They equal the Neumann
    series 1 + A1 + AA1 + ..., where A is the damped transition matrix and each term costs a join
    and an aggregation. Direct summation needs about 150 terms. Instead, each cycle computes a few,
    combines their partial sums to minimize the residual ``rest`` (reduced rank extrapolation), and
    restarts from that residual. The maximum residual bounds the relative error of every weight.
    """
    # Self-loops carry each domain's earlier terms through every iteration.
    self_loops = domains.select("domain", F.lit(0), "domain", F.lit(0.0))
    edges = broadcast_if_small(materialize(edges.union(self_loops)))
    is_self_loop = F.col("domain") == F.col("target")
    state = domains.withColumns({"weight": F.lit(0.0), "rest": F.lit(1.0)})
    terms = [f"term_{step}" for step in range(_STEPS_PER_CYCLE + 1)]
    while True:
        state = state.withColumnRenamed("rest", terms[0])
        for step in range(1, len(terms)):
            carry_cols = ["shards", "weight", *terms[:step]]
            state = (
                state.withColumn(
                    "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
                )
                .join(edges, ["domain", "shard"])
                .groupBy("target")
                .agg(
                    *(
                        F.max(F.when(is_self_loop, F.col(name))).alias(name)
                        for name in carry_cols
                    ),
                    F.sum(F.col("chance") * F.col(terms[step - 1])).alias(terms[step]),
                )
                .withColumnRenamed("target", "domain")
            )
        series = materialize(state)

        coeffs = _solve_least_squares_weights(series, terms)
        residual = sum(F.col(term) * float(coeff) for term, coeff in zip(terms, coeffs))
        delta = sum(
            F.col(term) * float(1 - coeff)
            for term, coeff in zip(terms, coeffs.cumsum())
        )
        improved, converged = series.agg(
            F.sum(F.abs(residual)) <= F.sum(F.abs(terms[-1])),
            F.count_if(F.abs(residual) > tolerance) == 0,
        ).first()
        if not (improved or converged):
            # Fall back to direct summation, which always reduces the residual and cannot stall.
            residual = F.col(terms[-1])
            delta = sum(map(F.col, terms[:-1]))
        state = series.withColumns(
            {"weight": F.col("weight") + delta, "rest": residual}
        ).drop(*terms)
        if converged:
            return state


def _solve_least_squares_weights(series: DataFrame, terms: list[str]) -> np.ndarray:
    """Return weights that sum to 1 and minimize the L2 norm of the combined ``terms`` columns."""
    exploded_terms = series.select(
        "*", F.posexplode(F.array(terms)).alias("place", "value")
    )
    gram = np.zeros((len(terms), len(terms)))
    dot_products = [F.sum(F.col("value") * F.col(term)) for term in terms]
    for index, *row in exploded_terms.groupBy("place").agg(*dot_products).collect():
        gram[index] = row
    norms = np.sqrt(gram.diagonal()) + 1e-100
    # The terms are nearly collinear, so regularize the diagonal to keep the matrix invertible.
    normalized_gram = gram / np.outer(norms, norms) + 1e-14 * np.eye(len(terms))
    coeffs = np.linalg.solve(normalized_gram, 1 / norms) / norms
    return coeffs / coeffs.sum()
