WITH alphabets AS (
    SELECT array_to_string([chr(code::INT) FOR code IN range(65281, 65375)], '') AS wide,
           array_to_string([chr(code::INT) FOR code IN range(33, 127)], '') AS narrow
), tidy AS (
    SELECT account_id,
           trim(regexp_replace(
               translate(COLUMNS(['holder_name', 'email', 'phone']),
                         (SELECT wide FROM alphabets), (SELECT narrow FROM alphabets)),
               '[ \t\r\n\x{3000}]+', ' ', 'g'), ' ')
    FROM accounts
)
SELECT account_id, nullif(holder_name, '') AS clean_name,
       CASE WHEN regexp_full_match(email, '[^ @]+@[^ @]+\.[^ @]+')
            THEN translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS clean_email,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS clean_phone
FROM tidy
