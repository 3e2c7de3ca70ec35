-- Checkpoint keys with an attempt that found neither phone nor email.
SELECT DISTINCT tax_id FROM enrich_checkpoint
WHERE regexp_matches(coalesce(phone, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$') AND regexp_matches(coalesce(email, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$')
