-- DuckDB counts edits in bytes, so each pair's characters are first renumbered into single bytes.
WITH holders AS (
    SELECT account_id, address.postcode AS postcode,
           regexp_extract_all(
               translate(holder_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t]'
           ) AS letters
    FROM accounts
    WHERE postcode <> '' AND len(letters) > 0
), pairs AS (
    SELECT a.account_id AS left_id, b.account_id AS right_id, a.postcode,
           levenshtein(
               array_to_string([chr(list_position(a.letters || b.letters, letter)) FOR letter IN a.letters], ''),
               array_to_string([chr(list_position(a.letters || b.letters, letter)) FOR letter IN b.letters], '')
           ) AS edits
    FROM holders a JOIN holders b ON a.postcode = b.postcode AND a.account_id < b.account_id
    WHERE abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT * FROM pairs WHERE edits <= 2
