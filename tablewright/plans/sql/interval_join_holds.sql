SELECT p.posting_id, p.account_id, p.posted_at, count(h.hold_id) AS hold_count,
       coalesce(sum(h.amount), 0) AS held_amount
FROM (SELECT DISTINCT posting_id, account_id, posted_at FROM postings) p
LEFT JOIN account_holds h
       ON h.account_id = p.account_id AND h.starts_at <= p.posted_at
      AND p.posted_at < coalesce(h.ends_at, 'infinity')
GROUP BY ALL
