"""Team ratings adjusted for opponent strength: Elo, PageRank and Colley.

All three are iterative. Each iteration is one Spark query over the teams and their pairings, and ends
in a reliable checkpoint, so at most one iteration is recomputed if an executor is lost.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from touchline.functions.columns import all_not_null, sum_or_zero
from touchline.functions.matches import has_outcome, has_two_teams, month_start
from touchline.functions.times import date_literal
from touchline.operators.games import explode_match_sides
from touchline.operators.graph import team_graph
from touchline.session import checkpointed, discard_checkpoint, staging

ELO_START = 1500.0
ELO_STEP = 20.0
ELO_SCALE = 400.0

_MAX_SOLVER_STEPS = 10_000


def get_decided_games(matches: DataFrame) -> DataFrame:
    """Return one row per side of each finished match with two distinct teams and a valid outcome."""
    return explode_match_sides(matches.where(has_outcome() & has_two_teams()))


class _IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self, **metrics: Column):
        self._figures = [metric.alias(name) for name, metric in metrics.items()]
        self._last: DataFrame | None = None

    def save(self, state: DataFrame) -> tuple[DataFrame, dict]:
        """Checkpoint `state` and compute its aggregate metrics in the same pass."""
        observation = Observation()
        state = checkpointed(state.observe(observation, *self._figures))
        if self._last is not None:
            discard_checkpoint(self._last)
        self._last = state
        return state, observation.get


def compute_elo_ratings(matches: DataFrame, k_factor: float = ELO_STEP) -> DataFrame:
    """Compute each team's Elo rating at the end of every month in which it played.

    All matches in a month use the start-of-month ratings, so each month is one parallel update.
    """
    pairings = (
        get_decided_games(matches.where(all_not_null("match_date")))
        .where(F.col("team_id") < F.col("opponent_id"))
        .groupBy(month_start("match_date").alias("month"), "team_id", "opponent_id")
        .agg(
            F.count("*").alias("games"),
            F.sum(F.col("win") + F.col("draw") / 2).alias("score"),
        )
        .withColumnsRenamed({"team_id": "a", "opponent_id": "b"})
    )
    # Start with no ratings. The empty DataFrame also provides the output schema if there are no matches.
    ratings = pairings.limit(0).selectExpr("a AS team_id", "games", "score AS rating")
    history = [ratings.withColumn("rating_month", F.lit(None).cast("date"))]
    with staging(matches.sparkSession) as stage:
        pairings = stage(pairings.hint("rebalance", "month"), "month")
        for (first_day,) in sorted(pairings.select("month").distinct().collect()):
            month = date_literal(first_day)
            ratings = checkpointed(
                _apply_monthly_elo_update(
                    ratings, pairings.where(F.col("month") == month), k_factor
                )
            )
            history.append(ratings.where("games > 0").withColumn("rating_month", month))
    return reduce(DataFrame.union, history).select(
        "team_id", "rating_month", "games", "rating"
    )


def _apply_monthly_elo_update(
    ratings: DataFrame, pairings: DataFrame, k_factor: float
) -> DataFrame:
    """Apply one month's pairings and return every team's rating and game count for that month."""
    # Explode each pairing into one row per team to look up both ratings in a single join, then regroup.
    expected_score_sql = (
        f"1 / (1 + pow(10, sum(if(team_id = a, -start, start)) / {ELO_SCALE}D))"
    )
    rating_deltas = (
        pairings.selectExpr(
            "a", "b", "games", "score", "explode(array(a, b)) AS team_id"
        )
        .join(ratings.drop("games").hint("shuffle_hash"), "team_id", "left")
        .selectExpr("*", f"coalesce(rating, {ELO_START}D) AS start")
        .groupBy("a", "b", "games", "score")
        .agg(F.expr(f"{k_factor}D * (score - games * {expected_score_sql}) AS gain"))
        .selectExpr(
            "stack(2, a, gain, b, -gain) AS (team_id, gain)", "games", "NULL AS rating"
        )
    )
    return (
        rating_deltas.union(ratings.selectExpr("team_id", "0D", "0L", "rating"))
        .groupBy("team_id")
        .agg(
            F.expr("sum(games) AS games"),
            F.expr(f"coalesce(max(rating), {ELO_START}D) + sum(gain) AS rating"),
        )
    )


def compute_win_pagerank(
    matches: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over a graph with one edge from loser to winner per defeat.

    Unbeaten teams are dangling nodes whose scores are spread uniformly over all teams. Scores sum to 1.
    """
    wins = get_decided_games(matches).where("win = 1")
    with team_graph(
        wins.selectExpr("opponent_id AS source", "team_id AS target")
    ) as graph:
        num_teams = max(graph.size, 1)
        checkpointer = _IterationCheckpointer(
            unbeaten=sum_or_zero(F.when(F.col("outgoing") == 0, F.col("score")))
        )
        static_columns = graph.teams.columns
        state = graph.teams.withColumn("score", F.lit(1 / num_teams))
        state, metrics = checkpointer.save(state)
        for _ in range(steps):
            base_score = (1 - damping + damping * metrics["unbeaten"]) / num_teams
            state = graph.with_inflow(state, "try_divide(score, outgoing)").selectExpr(
                *static_columns, f"{base_score!r}D + {damping!r}D * inflow AS score"
            )
            state, metrics = checkpointer.save(state)
    return state.selectExpr(
        "team_id", "incoming AS wins", "outgoing AS losses", "score"
    )


def compute_colley_ratings(matches: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Compute Colley ratings (win rates adjusted for opponent ratings) to within `tolerance`.

    The ratings solve `(2 + games) * rating - sum of opponents' ratings = 1 + (wins - losses) / 2`. The
    solver is the conjugate gradient method with a diagonal preconditioner, using the Chronopoulos
    and Gear (1989) variant that needs one pass per iteration. The matrix is diagonally dominant by a
    margin of 2, so each rating's error is bounded by half the largest absolute residual.
    """
    games = get_decided_games(matches)
    win_loss_counts = games.groupBy("team_id").agg(
        F.sum("win").alias("wins"), F.count_if(F.col("result") == "L").alias("losses")
    )
    preconditioned_residual_sql = "residual / (2 + outgoing)"
    checkpointer = _IterationCheckpointer(
        energy=F.expr(f"sum(residual * {preconditioned_residual_sql})"),
        curvature=F.expr(f"sum((residual - inflow) * {preconditioned_residual_sql})"),
        error=F.expr("coalesce(max(abs(residual)) / 2, 0)"),
    )
    with team_graph(
        games.selectExpr("team_id AS source", "opponent_id AS target")
    ) as graph:
        # Each iteration updates `rating` along `direction`; `effect` is the Colley matrix times `direction`.
        static_columns = ("team_id", "shards", "outgoing", "wins", "losses")
        state = graph.teams.join(win_loss_counts, "team_id").selectExpr(
            *static_columns,
            "0.5D AS rating",
            "(wins - losses) / 2 AS residual",
            "0D AS direction",
            "0D AS effect",
        )
        residual_norm_sq = step_size = float("inf")
        for _ in range(_MAX_SOLVER_STEPS):
            state, metrics = checkpointer.save(
                graph.with_inflow(state, preconditioned_residual_sql)
            )
            if metrics["error"] <= tolerance:
                return state.selectExpr(
                    "team_id", "outgoing AS games", "wins", "losses", "rating"
                )
            beta, residual_norm_sq = (
                metrics["energy"] / residual_norm_sq,
                metrics["energy"],
            )
            step_size = residual_norm_sq / (
                metrics["curvature"] - beta * residual_norm_sq / step_size
            )
            direction_sql = f"({preconditioned_residual_sql} + {beta!r}D * direction)"
            matvec_sql = f"(residual - inflow + {beta!r}D * effect)"
            state = state.selectExpr(
                *static_columns,
                f"rating + {step_size!r}D * {direction_sql} AS rating",
                f"residual - {step_size!r}D * {matvec_sql} AS residual",
                f"{direction_sql} AS direction",
                f"{matvec_sql} AS effect",
            )
    raise ArithmeticError(
        f"the ratings did not settle within {_MAX_SOLVER_STEPS} steps"
    )
