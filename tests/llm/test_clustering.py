from hashlib import sha256

import numpy as np
import pytest

from crewmap.llm.clustering import assign_clusters, cluster_vectors, load_centroids
from crewmap.llm.subvectors import MAX_ROWS, Shard
from tests.llm.corpus import assert_rows
from tests.llm.embeddings import make_embeddings_df


def reference_kmeans(rows, clusters, iterations, seed):
    """Run k-means in plain Python and return the centroids and each row's (id, cluster, squared distance)."""

    def sampling_key(row):
        return (
            sha256(f"{seed}:{'' if row[0] is None else row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest_centroid(vector):
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    centroids = [
        list(vector) for _, vector in sorted(rows, key=sampling_key)[:clusters]
    ]
    for _ in range(iterations):
        vectors_by_cluster = {}
        for _, vector in rows:
            vectors_by_cluster.setdefault(find_nearest_centroid(vector)[0], []).append(
                vector
            )
        for cluster, members in vectors_by_cluster.items():
            centroids[cluster] = [
                sum(entries) // len(members) for entries in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows
    ]


@pytest.mark.parametrize("block_width", [1, 2, 5])
def test_full_shard_is_lossless_and_deduplicates_subvectors(block_width):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (MAX_ROWS, 5))
    centroids = rng.integers(-3, 4, (3, 5))
    vectors[:, 4] = np.arange(MAX_ROWS) - 2**29
    shard = Shard.encode(vectors, block_width)
    assert np.array_equal(shard.decode(), vectors)
    assert len(shard.blocks[0].dictionary) == len(
        np.unique(vectors[:, :block_width], axis=0)
    )
    assert np.array_equal(
        shard.distances(centroids), ((vectors[:, None] - centroids) ** 2).sum(2)
    )


@pytest.mark.parametrize(
    ("clusters", "block_width", "entries_per_shard"), [(6, 2, 1 << 21), (70, 3, 200)]
)
def test_clusters_match_reference_kmeans(
    spark, settings, monkeypatch, clusters, block_width, entries_per_shard
):
    monkeypatch.setattr("crewmap.llm.clustering._ENTRIES_PER_SHARD", entries_per_shard)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "45"})
    rows = list(enumerate(np.random.default_rng(3).integers(-2, 2, (300, 7)).tolist()))
    rows += [(vec_id, rows[0][1]) for vec_id in range(300, 450)]
    rows += [
        rows[1],
        (2, [9] * 7),
        (None, [5] * 7),
        (None, [-5] * 7),
        (2**62, [2**29, *[0] * 6]),
    ]
    invalid_rows = enumerate(
        [None, [], [1] * 6, [1] * 8, [None, *[1] * 6], [2**30, *[0] * 6]], -10
    )
    result = cluster_vectors(
        make_embeddings_df(spark, [*rows, *invalid_rows], "BIGINT"),
        7,
        clusters,
        4,
        2,
        block_width,
    )

    centroids, assignments = reference_kmeans(rows, clusters, 4, 2)
    assert result.centroids.tolist() == centroids
    assert_rows(result.assignments, "*", assignments)
    assert result.inertias() == [
        sum(row[2] for row in assignments if row[1] == cluster)
        for cluster in range(clusters)
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1, -2]), (2, [1, -2]), (3, [0, 0])]])
def test_fewer_vectors_than_clusters(spark, rows):
    result = cluster_vectors(
        make_embeddings_df(spark, rows, "INT"), width=2, clusters=5, iterations=2
    )
    centroids, assignments = reference_kmeans(rows, 5, 2, 0)
    assert result.centroids.tolist() == centroids
    assert_rows(result.assignments, "*", assignments)


def test_assigns_new_vectors_to_nearest_saved_centroid(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(4).integers(-2, 2, (200, 3)).tolist()))
    cluster_vectors(
        make_embeddings_df(spark, rows[:50], "BIGINT"), 3, 6, iterations=1
    ).save_centroids(tmp_path)
    centroids = load_centroids(spark, tmp_path)
    assert centroids.tolist() == reference_kmeans(rows[:50], 6, 1, 0)[0]

    rows += [rows[0], (None, [9, 9, 9])]
    invalid_rows = list(enumerate([None, [], [1, 1], [None, 1, 1], [2**30, 0, 0]], -10))
    new_df = make_embeddings_df(spark, [*rows, *invalid_rows], "BIGINT")
    columns = ["vec_id", "cluster", "distance"]
    row_distances = [
        (vec_id, ((vector - centroids) ** 2).sum(1).tolist()) for vec_id, vector in rows
    ]
    expected = [
        (vec_id, distances.index(min(distances)), min(distances))
        for vec_id, distances in row_distances
    ]
    unassigned = [(vec_id, None, None) for vec_id, _ in (*rows, *invalid_rows)]
    assert_rows(
        assign_clusters(new_df, centroids), columns, expected + unassigned[len(rows) :]
    )
    assert_rows(assign_clusters(new_df, centroids[:0]), columns, unassigned)
    assert not assign_clusters(new_df.limit(0), centroids).collect()


def test_resumes_from_saved_centroids(spark, tmp_path):
    rows = list(
        enumerate(np.random.default_rng(5).integers(-50, 50, (200, 3)).tolist())
    )
    vectors_df = make_embeddings_df(spark, rows, "BIGINT")
    cluster_vectors(vectors_df, 3, 6, iterations=1).save_centroids(tmp_path)
    saved_centroids = load_centroids(spark, tmp_path)
    result = cluster_vectors(vectors_df, 3, 6, iterations=2, start=saved_centroids)
    centroids, assignments = reference_kmeans(rows, 6, 3, 0)
    assert result.centroids.tolist() == centroids != saved_centroids.tolist()
    assert_rows(result.assignments, "*", assignments)
    assert np.array_equal(
        cluster_vectors(vectors_df.limit(0), 3, 6, 2, start=saved_centroids).centroids,
        saved_centroids,
    )


def test_supplied_centroids_yield_exact_distances_or_are_rejected(spark):
    origin_df = make_embeddings_df(spark, [(1, [0, 0])], "BIGINT")
    int32_centroids = np.array([[2**20, 0]], np.int32)
    assert_rows(
        assign_clusters(origin_df, int32_centroids),
        ["vec_id", "distance"],
        [(1, 2**40)],
    )
    for centroids in ([[0.5, 0.5]], [[2**32, 0]], [1, 2]):
        with pytest.raises(ValueError, match="centroids"):
            assign_clusters(origin_df, np.array(centroids))
    with pytest.raises(ValueError, match="rows of 2"):
        cluster_vectors(origin_df, 2, 1, 1, start=np.zeros((1, 3), int))
