"""DuckDB reference SQL for the exact corpus queries, written from their definitions without hashing.

These queries compare all pairs instead of generating candidates, so they only suit sample tables.
"""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWER_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Label each row of `nodes` with its smallest reachable id. `links` must list edges both ways.
_CONNECTED_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other
),
roots AS (SELECT id, min(other) AS root FROM reached GROUP BY id)"""

NEAR_DUPLICATE_VECTORS = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT one.id AS a, other.id AS b
    FROM usable one JOIN usable other ON len(one.vector) = len(other.vector) AND one.id <> other.id
    WHERE CASE WHEN len(one.vector) = len(other.vector)
               THEN list_cosine_similarity(one.vector, other.vector) >= 0.95 END
),{_CONNECTED_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links,
       root AS component_id, id = root AS kept
FROM roots
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE
nodes AS (SELECT doc_id AS id, regexp_extract_all({_LOWER_TEXT}, {_WORD}) AS words FROM documents),
places AS (
    SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM nodes
),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, string_agg(word, ' ') OVER five AS shingle
    FROM places
    WINDOW five AS (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
common AS (
    SELECT one.id AS a, other.id AS b, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes one ON one.id = a JOIN sizes other ON other.id = b
    WHERE 100 * shared >= 85 * (one.size + other.size - shared)
),{_CONNECTED_COMPONENTS_CTE}
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, root AS component_id, id = root AS kept
FROM roots LEFT JOIN sizes USING (id)
"""

BASE_QUALITY_MEASURES = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
),
places AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
phrases AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS phrase
    FROM places
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= n - 4
),
repeats AS (SELECT * FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM repeats)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""

_QUANTIZED_VECTORS = """
    SELECT vec_id, label, [try_cast(floor(256 * x::DOUBLE) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"""


def _assignment_cte(step: int) -> str:
    return f"""
assigned_{step} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - mean) * (x - mean))::BIGINT AS distance
    FROM components JOIN centroids_{step} USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
),"""


def _iteration_ctes(step: int) -> str:
    return f"""{_assignment_cte(step)}
centroids_{step + 1} AS MATERIALIZED (
    SELECT cluster, axis, coalesce(floor(sum(x) / count(x)), any_value(mean))::BIGINT AS mean
    FROM centroids_{step}
    LEFT JOIN (FROM assigned_{step} JOIN components USING (vec_id)) USING (cluster, axis)
    GROUP BY cluster, axis
),"""


VECTOR_CLUSTERS = f"""
WITH kept AS MATERIALIZED (FROM ({_QUANTIZED_VECTORS}) WHERE len(vector) = 64),
components AS (
    SELECT vec_id, generate_subscripts(vector, 1) AS axis, unnest(vector) AS x FROM kept
),
seeds AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INTEGER AS cluster
    FROM kept QUALIFY cluster < 40
),
centroids_0 AS (SELECT cluster, axis, x AS mean FROM seeds JOIN components USING (vec_id)),
{"".join(map(_iteration_ctes, range(5)))}{_assignment_cte(5)}
digests AS (
    SELECT cluster, sha256(string_agg(mean, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids_5 GROUP BY cluster
)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_5 JOIN digests USING (cluster)
"""

MINED_NEGATIVES = f"""
WITH labelled AS MATERIALIZED (
    SELECT vec_id, vector, label AS class FROM ({_QUANTIZED_VECTORS}) WHERE label IS NOT NULL
),
pairs AS MATERIALIZED (
    SELECT anchor.vec_id AS anchor_id, other.vec_id AS id, anchor.class = other.class AS alike,
           coalesce(list_sum([xy[1] * xy[2] FOR xy IN list_zip(anchor.vector, other.vector)]),
                    0)::BIGINT AS score
    FROM labelled anchor JOIN labelled other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 100 = 0
),
positives AS (
    FROM pairs WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, positive.id AS positive_id,
       (row_number() OVER (PARTITION BY anchor_id, positive.id
                           ORDER BY negative.score DESC, negative.id))::INTEGER AS rank,
       negative.id AS negative_id, positive.score AS positive_score,
       negative.score AS negative_score
FROM positives positive JOIN pairs negative USING (anchor_id)
WHERE NOT negative.alike
  AND 100 * negative.score BETWEEN 30 * positive.score AND 90 * positive.score
QUALIFY rank <= 10
"""
