"""Team ratings and connected components computed from the match graph."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import graph, ratings
from touchline.queries.workspace import Workspace


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Elo ratings for each team."""
    return ratings.compute_elo_ratings(Workspace(spark, data_dir).matches)


def schedule_adjusted_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Colley rating: its win rate adjusted for strength of schedule."""
    return ratings.compute_colley_ratings(Workspace(spark, data_dir).matches)


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams across all leagues with PageRank, weighting each win by the defeated team's rating."""
    return ratings.compute_win_pagerank(Workspace(spark, data_dir).matches)


def connected_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the match graph; ratings are only comparable within a component."""
    data = Workspace(spark, data_dir)
    return graph.find_connected_team_groups(data.matches, data.teams)
