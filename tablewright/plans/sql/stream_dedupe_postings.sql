SELECT DISTINCT posting_id, account_id, posted_at, received_at, kind, amount, ref_code FROM postings
