SELECT grouping(kind, channel, currency) AS level_id, kind, channel, currency,
       count(*) AS posting_count, count(DISTINCT account_id) AS account_count, sum(amount) AS total
FROM (SELECT DISTINCT * FROM postings)
GROUP BY CUBE (kind, channel, currency)
