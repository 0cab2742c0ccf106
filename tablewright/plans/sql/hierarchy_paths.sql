WITH RECURSIVE reached AS (
    SELECT c.center_id, if(c.parent_id IS NULL, 'rooted', 'orphaned') AS outcome, [c.center_id] AS id_path
    FROM cost_centers c ANTI JOIN cost_centers p ON p.center_id = c.parent_id
    UNION ALL
    SELECT c.center_id, r.outcome, list_append(r.id_path, c.center_id)
    FROM reached r JOIN cost_centers c ON c.parent_id = r.center_id
)
SELECT center_id, coalesce(outcome, 'looping') AS outcome, id_path[1] AS top_id, len(id_path) - 1 AS depth, id_path
FROM cost_centers LEFT JOIN reached USING (center_id)
