WITH RECURSIVE reached(account_id, hops, source_id) USING KEY (account_id) AS (
    SELECT account_id, 0::BIGINT, account_id FROM accounts WHERE status = 'frozen'
    UNION ALL
    SELECT p.payee_id, min(r.hops) + 1, min(r.source_id)
    FROM reached r JOIN postings p ON p.account_id = r.account_id
    WHERE p.kind = 'transfer' AND p.payee_id NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY p.payee_id
)
SELECT * FROM reached
