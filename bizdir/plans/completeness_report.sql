-- Fill counts and whole percents of seven columns over the stored master.
WITH t AS (SELECT * FROM master_snapshot),
n AS (SELECT count(*) AS total FROM t),
f AS (
  SELECT 'tax_id' AS "column", count(*) FILTER (WHERE NOT regexp_matches(coalesce(tax_id, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$')) AS filled FROM t
  UNION ALL SELECT 'name', count(*) FILTER (WHERE NOT regexp_matches(coalesce(name, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$')) FROM t
  UNION ALL SELECT 'address', count(*) FILTER (WHERE NOT regexp_matches(coalesce(address, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$')) FROM t
  UNION ALL SELECT 'founded_year', count(*) FILTER (WHERE NOT regexp_matches(coalesce(founded_year, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$')) FROM t
  UNION ALL SELECT 'phone', count(*) FILTER (WHERE NOT regexp_matches(coalesce(phone, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$')) FROM t
  UNION ALL SELECT 'email', count(*) FILTER (WHERE NOT regexp_matches(coalesce(email, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$')) FROM t
  UNION ALL SELECT 'industry', count(*) FILTER (WHERE NOT regexp_matches(coalesce(industry, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$')) FROM t
)
SELECT "column", CAST(filled AS BIGINT) AS filled,
       CAST(CASE WHEN total = 0 THEN NULL ELSE round_even(filled / total * 100, 0) END AS INTEGER) AS percent
FROM f, n
