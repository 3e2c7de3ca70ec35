-- Checkpoint keys that count as done (retry on).
SELECT tax_id FROM enrich_checkpoint GROUP BY tax_id
HAVING NOT bool_or(regexp_matches(coalesce(phone, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$') AND regexp_matches(coalesce(email, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$'))
