"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crewmap.operators.keyed import lookup_join, aggregate_by_key
from crewmap.session import materialize_as_table, scratch_folder
from crewmap.storage.files import Folder


def connected_components(
    edges_df: DataFrame,
    finish: Callable[[DataFrame], DataFrame | None] = lambda _: None,
    repeats: bool = True,
) -> DataFrame:
    """Return ``node, component`` labels for an undirected graph with edges ``a, b``.

    Each component is labelled with an arbitrary member node. Isolated nodes are omitted.

    Each iteration assigns every node to the lowest-hash node among itself and its neighbours, and keeps
    only edges between different groups. Even long chains halve each iteration, completed components
    drop out, and the neighbours of high-degree nodes are only aggregated, never collected.

    After each iteration, ``finish`` may label the contracted graph by a faster method if it is small enough.
    Pass ``repeats=False`` for distinct edges to skip the deduplication shuffle. The result is the same.

    Each iteration's edges are deleted once the next are written. Only the tables backing the result
    remain in shared storage: the assignments from every iteration and the edges from the last.
    """
    assignments = []
    edge_store = _EdgeStore(edges_df.sparkSession)
    edges_df = edge_store.replace(edges_df, repeats)
    while not edges_df.isEmpty():
        if assignments and (remaining_labels_df := finish(edges_df)) is not None:
            assignments.append(remaining_labels_df)
            break
        assignment_df = materialize_as_table(
            _assign_min_neighbour(edges_df, seed=len(assignments))
        )
        assignments.append(assignment_df)
        for endpoint, other_endpoint in ("ab", "ba"):
            relabelled_df = lookup_join(
                edges_df, assignment_df.toDF(endpoint, "component"), endpoint, "inner"
            )
            edges_df = relabelled_df.selectExpr(
                f"component AS {endpoint}", other_endpoint
            )
        edges_df = edge_store.replace(edges_df)

    labels_df = assignments.pop() if assignments else edges_df.toDF("node", "component")
    for assignment_df in reversed(assignments):
        labels_df = _relabel(assignment_df, labels_df)
    return labels_df


class _EdgeStore:
    """Stores the current edge list as Parquet in a new scratch directory in shared storage."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = Folder(spark, scratch_folder(spark))
        self._written = 0

    def replace(self, edges_df: DataFrame, repeats: bool = True) -> DataFrame:
        """Replace the stored edges, dropping self-loops. The new edges may be derived from the old ones."""
        canonical_df = edges_df.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        table_path = self._folder.path(f"edges-{self._written}")
        (canonical_df.distinct() if repeats else canonical_df).write.parquet(table_path)
        if self._written:
            self._folder.delete(f"edges-{self._written - 1}")
        self._written += 1
        return self._spark.read.schema(canonical_df.schema).parquet(table_path)


def _assign_min_neighbour(edges_df: DataFrame, seed: int) -> DataFrame:
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS lower_end",
    )
    return aggregate_by_key(
        candidates_df,
        "node",
        f"min_by(lower_end, xxhash64({seed}, lower_end)) AS component",
    )


def _relabel(assignment_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Propagate each group's label from later iterations to its member nodes."""
    joined_df = lookup_join(
        assignment_df, labels_df.toDF("component", "moved_to"), "component"
    )
    return joined_df.selectExpr("node", "coalesce(moved_to, component) AS component")
