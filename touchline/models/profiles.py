"""Team similarity and clustering based on win rate, scoring and defence features."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import all_not_null
from touchline.operators.joins import skew_join
from touchline.operators.neighbours import find_nearest_neighbours
from touchline.operators.ratings import get_decided_games
from touchline.session import checkpointed

MIN_GAMES = 10
PROFILE_FEATURES = ("win_rate", "goals_per_game", "clean_sheet_rate")
SCALED_FEATURES = tuple(f"scaled_{feature}" for feature in PROFILE_FEATURES)

_MAX_FIT_ATTEMPTS = 5


def team_profiles(matches: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compute `PROFILE_FEATURES` and unit-variance `SCALED_FEATURES` for teams with at least `min_games` games."""
    profiles = checkpointed(
        get_decided_games(matches.where(all_not_null("home_goals", "away_goals")))
        .groupBy("team_id")
        .agg(
            F.count("*").alias("games"),
            F.avg("win").alias("win_rate"),
            F.avg("scored").alias("goals_per_game"),
            F.avg((F.col("conceded") == 0).cast("int")).alias("clean_sheet_rate"),
        )
        .where(F.col("games") >= min_games)
    )
    stddevs = profiles.agg(*map(F.stddev_pop, PROFILE_FEATURES)).first()
    return profiles.withColumns(
        {
            scaled: F.col(name) / (std or 1.0)
            for scaled, name, std in zip(SCALED_FEATURES, PROFILE_FEATURES, stddevs)
        }
    )


def similar_teams(
    matches: DataFrame, k: int = 5, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return each team's `k` nearest neighbours by scaled profile."""
    neighbours = find_nearest_neighbours(
        team_profiles(matches, min_games), "team_id", SCALED_FEATURES, k
    )
    return neighbours.withColumnRenamed("neighbour", "similar_team_id")


def team_style_clusters(
    matches: DataFrame, k: int = 5, min_games: int = MIN_GAMES
) -> DataFrame:
    """Group teams into `k` clusters of similar profiles with k-means."""
    profiles = team_profiles(matches, min_games)
    # Deduplicate identical profiles into one weighted point so they cannot seed multiple clusters.
    distinct_profiles = checkpointed(profiles.groupBy(*SCALED_FEATURES).count())
    if distinct_profiles.count() <= k:
        cluster_id = F.row_number().over(Window.orderBy(*SCALED_FEATURES)) - 1
        clustered = skew_join(
            profiles,
            distinct_profiles.withColumn("cluster", cluster_id),
            SCALED_FEATURES,
        )
    else:
        features = array_to_vector(F.array(*SCALED_FEATURES))
        model = _fit_clusters(distinct_profiles.withColumn("features", features), k)
        clustered = model.transform(profiles.withColumn("features", features))
    return clustered.select("team_id", *PROFILE_FEATURES, "cluster")


def _fit_clusters(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(
        k=k, weightCol="count", predictionCol="cluster", maxIter=100, tol=5e-3
    )
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise ArithmeticError(
        f"k-means left one of {k} clusters empty with each of {_MAX_FIT_ATTEMPTS} seeds"
    )
