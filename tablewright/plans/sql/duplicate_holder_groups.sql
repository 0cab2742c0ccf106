WITH RECURSIVE contacts AS (
    SELECT account_id, unnest([
        'email ' || nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM accounts
), reached AS (
    SELECT account_id, account_id AS other_id FROM accounts
    UNION
    SELECT r.account_id, b.account_id
    FROM reached r JOIN contacts a ON a.account_id = r.other_id JOIN contacts b ON b.contact = a.contact
)
SELECT account_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY account_id
