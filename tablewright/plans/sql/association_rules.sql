WITH RECURSIVE tagged AS MATERIALIZED (
    SELECT DISTINCT * FROM (SELECT posting_id, unnest(string_split(tag_list, '|')) AS tag FROM postings) WHERE tag <> ''
), baskets AS MATERIALIZED (
    SELECT count(DISTINCT posting_id) AS n FROM tagged
), held(posting_id, tags, holders) AS (
    SELECT DISTINCT posting_id, []::VARCHAR[], n FROM tagged, baskets
    UNION ALL
    SELECT posting_id, list_append(tags, tag), count(*) OVER (PARTITION BY tags, tag) AS together
    FROM held JOIN tagged USING (posting_id), baskets
    WHERE tag > coalesce(tags[-1], '')
    QUALIFY together >= 5 AND 1000 * together >= n
), frequent AS MATERIALIZED (
    SELECT DISTINCT tags, holders FROM held
), rules AS (
    SELECT [tag FOR tag IN tags IF tag <> consequent] AS others, consequent, holders AS basket_count
    FROM (SELECT *, unnest(tags) AS consequent FROM frequent WHERE len(tags) > 1)
)
SELECT array_to_string(others, '|') AS antecedent, consequent, basket_count, basket_count / n AS support,
       basket_count / a.holders AS confidence, confidence * n / c.holders AS lift
FROM rules JOIN frequent a ON a.tags = others JOIN frequent c ON c.tags = [consequent], baskets
WHERE 5 * basket_count >= a.holders
