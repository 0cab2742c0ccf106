WITH RECURSIVE stakes AS (
    SELECT owner_id, owned_id, max(fraction)::DOUBLE AS fraction
    FROM ownership_stakes
    WHERE fraction > 0 AND owner_id <> owned_id
    GROUP BY ALL
), chains AS (
    SELECT owner_id, owned_id, fraction, [owner_id, owned_id] AS visited FROM stakes
    UNION ALL
    SELECT c.owner_id, s.owned_id, c.fraction * s.fraction, list_append(c.visited, s.owned_id)
    FROM chains c JOIN stakes s ON s.owner_id = c.owned_id
    WHERE NOT list_contains(c.visited, s.owned_id)
)
SELECT owner_id, owned_id, count(*) AS chain_count, min(len(visited)) - 1 AS min_links,
       sum(fraction) AS total_fraction
FROM chains
GROUP BY ALL
