WITH RECURSIVE below AS (
    SELECT center_id, center_id AS member_id FROM cost_centers
    UNION
    SELECT b.center_id, c.center_id FROM below b JOIN cost_centers c ON c.parent_id = b.member_id
), charged AS (
    SELECT center_id AS member_id, count(*) AS entries, sum(amount) AS total
    FROM (SELECT DISTINCT * FROM postings)
    GROUP BY center_id
)
SELECT center_id, count(*) AS subtree_size, coalesce(sum(total) FILTER (member_id = center_id), 0) AS own_total,
       coalesce(sum(entries), 0)::BIGINT AS subtree_postings, coalesce(sum(total), 0) AS subtree_total
FROM below LEFT JOIN charged USING (member_id)
GROUP BY center_id
