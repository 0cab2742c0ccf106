WITH members AS (
    SELECT *, first(account_id) OVER seniority AS survivor, row_number() OVER seniority AS place
    FROM accounts
    WINDOW seniority AS (
        PARTITION BY coalesce(nullif(regexp_replace(phone, '[^0-9]', '', 'g'), ''), 'alone ' || account_id)
        ORDER BY opened_on NULLS LAST, account_id)
), folded AS (
    SELECT survivor, arg_min(holder_name, place) AS holder_name, arg_min(email, place) AS email,
           arg_min(tier, place) AS tier, arg_min(credit_limit, place) AS credit_limit, count(*) AS member_count
    FROM members GROUP BY survivor
)
SELECT survivor AS account_id, holder_name, email, tier, credit_limit, member_count,
       coalesce(p.n, 0) AS posting_rows, coalesce(h.n, 0) AS hold_rows, coalesce(r.n, 0) AS payee_rows,
       coalesce(p.total, 0)::DECIMAL(38, 2) AS total
FROM folded
LEFT JOIN (SELECT survivor, count(*) AS n, sum(amount) AS total
           FROM postings JOIN members USING (account_id) GROUP BY ALL) p USING (survivor)
LEFT JOIN (SELECT survivor, count(*) AS n
           FROM account_holds JOIN members USING (account_id) GROUP BY ALL) h USING (survivor)
LEFT JOIN (SELECT survivor, count(*) AS n
           FROM postings JOIN members ON payee_id = members.account_id GROUP BY ALL) r USING (survivor)
