WITH RECURSIVE edges AS ($credit_edges), arcs AS (
    SELECT unnest(['film', 'person']) AS kind, unnest([film, person]) AS id,
        unnest(['person', 'film']) AS to_kind, unnest([person, film]) AS to_id
    FROM edges
), nodes AS (SELECT kind, id, count(*) AS degree, count(*) OVER () AS n FROM arcs GROUP BY kind, id), scores AS (
    SELECT 0 AS step, kind, id, degree, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, t.kind, t.id, t.degree, 0.15 / t.n + 0.85 * sum(score / s.degree)
    FROM scores s JOIN arcs a USING (kind, id) JOIN nodes t ON t.kind = a.to_kind AND t.id = a.to_id
    WHERE step < 20 GROUP BY step, t.kind, t.id, t.degree, t.n
)
SELECT kind, id, degree, score FROM scores WHERE step = 20
