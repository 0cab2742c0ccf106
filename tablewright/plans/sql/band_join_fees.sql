SELECT posting_id, band_id, band_name, magnitude, round(magnitude * fee_rate, 2)::DECIMAL(14,2) AS fee
FROM (SELECT DISTINCT posting_id, abs(amount) AS magnitude FROM postings)
LEFT JOIN fee_bands ON lo <= magnitude AND (hi IS NULL OR magnitude < hi)
