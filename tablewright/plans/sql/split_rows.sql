SELECT posting_id, generate_subscripts(tokens, 1) AS token_no, unnest(tokens) AS token
FROM (SELECT DISTINCT posting_id, string_split(tag_list, '|') AS tokens FROM postings)
