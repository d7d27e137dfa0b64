"""Team graph operations: message passing over weighted edges, and connected components."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.matches import has_two_teams
from touchline.operators.games import filter_finished_matches
from touchline.operators.joins import skew_join
from touchline.session import checkpointed, get_shuffle_partitions, staging

# Above this out-degree, a team's outgoing edges are sharded across several tasks.
EDGES_PER_SHARD = 2000

_EDGES_PER_PARTITION = 25_000


@dataclass(frozen=True)
class TeamGraph:
    """A directed graph with pre-partitioned edges, so each iteration shuffles only per-team values.

    Attributes:
        teams: `team_id`, its total `incoming` and `outgoing` weight, and its number of `shards`.
        size: The number of teams.
    """

    teams: DataFrame
    size: int
    _edges: DataFrame

    def with_inflow(self, state: DataFrame, value: str) -> DataFrame:
        """Add `inflow`: the sum, over a team's incoming edges, of weight times the source's `value`.

        `state` has one row per team, with `team_id`, `shards` and any other numeric columns; `value` is
        a SQL expression over them.
        """
        source_values = state.selectExpr(
            "team_id AS source",
            "explode(sequence(0, shards - 1)) AS shard",
            f"{value} AS value",
        )
        contributions = self._edges.join(
            source_values.hint("shuffle_hash"), ["source", "shard"]
        ).selectExpr("target AS team_id", "weight * value AS inflow")
        # The state columns are null in the contribution rows, so summing them preserves their values.
        sum_columns = [
            *(column for column in state.columns if column != "team_id"),
            "inflow",
        ]
        return (
            state.selectExpr("*", "0D AS inflow")
            .unionByName(contributions, allowMissingColumns=True)
            .groupBy("team_id")
            .sum(*sum_columns)
            .toDF("team_id", *sum_columns)
        )


@contextmanager
def team_graph(links: DataFrame) -> Iterator[TeamGraph]:
    """Yield the graph of `source` to `target` links, weighting each edge by its number of links."""
    edges = checkpointed(
        links.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (team_id, incoming, outgoing)"
    )
    num_shards = F.floor(F.count_if(F.col("outgoing") > 0) / EDGES_PER_SHARD) + 1
    teams = checkpointed(
        endpoints.groupBy("team_id").agg(
            F.sum("incoming").alias("incoming"),
            F.sum("outgoing").alias("outgoing"),
            num_shards.alias("shards"),
        )
    )
    num_partitions = min(
        edges.count() // _EDGES_PER_PARTITION + 2,
        get_shuffle_partitions(links.sparkSession),
    )
    partitioned_edges = (
        edges.join(teams.selectExpr("team_id AS source", "shards"), "source")
        .selectExpr(
            "source", "pmod(xxhash64(target), shards) AS shard", "target", "weight"
        )
        .repartition(num_partitions, "source", "shard")
    )
    try:
        yield TeamGraph(teams, teams.count(), partitioned_edges.persist())
    finally:
        partitioned_edges.unpersist()


def find_connected_team_groups(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Label each team with the smallest id and the size of its connected component in the match graph."""
    nodes = teams.select(F.col("id").alias("node"))
    links = (
        build_undirected_edges(
            filter_finished_matches(matches).where(has_two_teams()),
            "home_team_id",
            "away_team_id",
        )
        .join(nodes.toDF("a"), "a", "left_semi")
        .join(nodes.toDF("b"), "b", "left_semi")
    )
    with staging(matches.sparkSession) as stage:
        initial_labels = nodes.withColumn("label", F.col("node"))
        labelled_nodes = checkpointed(
            relabel_nodes(initial_labels, _find_connected_components(links, stage))
        )
    components = labelled_nodes.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = skew_join(labelled_nodes, components, ["label"])
    return members.select(F.col("node").alias("team_id"), "group_id", "group_size")


def build_undirected_edges(
    rows: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return the distinct undirected edges between two columns as `a` and `b`, with the smaller id in `a`."""
    return rows.select(
        F.least(src_column, dst_column).alias("a"),
        F.greatest(src_column, dst_column).alias("b"),
    ).distinct()


def relabel_nodes(
    rows: DataFrame, labels: DataFrame, column: str = "label"
) -> DataFrame:
    """Replace each value of `column` that is a `node` in `labels` with that node's `label`."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("label").alias("new_label")
    )
    return (
        skew_join(rows, lookup, [column], "left")
        .withColumn(column, F.coalesce("new_label", column))
        .drop("new_label")
    )


def _find_connected_components(
    links: DataFrame, stage: Callable, depth: int = 0
) -> DataFrame:
    """Assign each node in `links` a `label`: the id of a representative node of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the node with
    the lowest hash among itself and its neighbours, and the contracted graph is solved recursively.
    Each round removes a constant fraction of the nodes, so even a long chain takes O(log n) rounds.
    """
    links = stage(links)
    adjacency = links.selectExpr("stack(2, a, b, b, a) AS (node, label)")
    if links.isEmpty():
        return adjacency

    def hash_node(node: Column | str) -> Column:
        return F.xxhash64(node, F.lit(depth))

    min_neighbour = F.min_by("label", hash_node("label"))
    representative = F.when(
        hash_node(min_neighbour) < hash_node("node"), min_neighbour
    ).otherwise(F.col("node"))
    labels = adjacency.groupBy("node").agg(representative.alias("label"))
    labels = stage(relabel_nodes(labels, labels))
    contracted_edges = relabel_nodes(
        relabel_nodes(links, labels, "a"), labels, "b"
    ).where("a != b")
    return relabel_nodes(
        labels,
        _find_connected_components(
            build_undirected_edges(contracted_edges, "a", "b"), stage, depth + 1
        ),
    )
