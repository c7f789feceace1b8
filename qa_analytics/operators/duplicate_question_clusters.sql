-- Connected components of the undirected duplicate links, by transitive closure.
WITH RECURSIVE edges AS (
    SELECT PostId AS a, RelatedPostId AS b FROM post_links
    WHERE LinkTypeId = 3 AND PostId IS NOT NULL AND RelatedPostId IS NOT NULL
),
steps AS (
    SELECT a, b FROM edges UNION SELECT b, a FROM edges
    UNION SELECT a, a FROM edges UNION SELECT b, b FROM edges
),
reach(node, other) AS (
    SELECT a, b FROM steps
    UNION
    SELECT r.node, s.b FROM reach r JOIN steps s ON r.other = s.a
)
SELECT node AS PostId, min(other) AS cluster_id, count(DISTINCT other)::BIGINT AS cluster_size
FROM reach GROUP BY node
