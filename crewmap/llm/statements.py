"""DuckDB SQL reference implementations of selected queries, written for clarity rather than scale."""

SECRET_SPANS_SQL = r"""
WITH rules(rank, kind, pattern, part, shortest) AS (VALUES
    (1, 'assign',
        '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2, 6),
    (2, 'access', 'AKIA[A-Z0-9]+', 0, 20),
    (3, 'hex', '[0-9a-f]+', 0, 24)
), matches AS (
    SELECT doc_id, rank, kind, shortest,
        generate_subscripts(regexp_extract_all(text, pattern), 1) AS place,
        length(unnest(regexp_split_to_array(text, pattern))) AS gap,
        length(unnest(regexp_extract_all(text, pattern))) AS width,
        length(unnest(regexp_extract_all(text, pattern, part))) AS checked
    FROM documents, rules
), spans AS (
    SELECT *, sum(gap + width) OVER (PARTITION BY doc_id, rank ORDER BY place) AS stop
    FROM matches QUALIFY checked >= shortest
)
SELECT doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(
        string_agg(kind || ':' || stop - width || ':' || stop, ',' ORDER BY stop - width, rank), ''
    )) AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""

_ASSIGN_CLUSTERS_SQL = """
), nearest{turn} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM entries JOIN centroids{turn} USING (dimension)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
"""

_UPDATE_CENTROIDS_SQL = """
), centroids{next} AS MATERIALIZED (
    SELECT cluster, dimension, coalesce(floor(sum(x) / count(x))::BIGINT, c) AS c
    FROM centroids{turn} LEFT JOIN (FROM nearest{turn} JOIN entries USING (vec_id)) USING (cluster, dimension)
    GROUP BY cluster, dimension, centroids{turn}.c
"""

EMBEDDING_CLUSTERS_SQL = f"""
WITH usable AS (
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), entries AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension,
        floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM usable
), seeds AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS place FROM usable
), centroids0 AS (
    SELECT place AS cluster, dimension, x AS c FROM entries JOIN seeds USING (vec_id) WHERE place < 40
{"".join((_ASSIGN_CLUSTERS_SQL + _UPDATE_CENTROIDS_SQL).format(turn=i, next=i + 1) for i in range(5))}
{_ASSIGN_CLUSTERS_SQL.format(turn=5)}
), digests AS (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY dimension)) AS centroid_sha256
    FROM centroids5 GROUP BY cluster
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM nearest5 JOIN digests USING (cluster)
"""
