-- Master phones normalized to nine or ten digits starting with 0, else ''.
WITH d AS (
  SELECT coalesce(tax_id, '') AS tax_id, coalesce(phone, '') AS raw_phone,
         regexp_replace(coalesce(phone, ''), '\P{Nd}', '', 'g') AS digits
  FROM master_snapshot
), l AS (
  SELECT *, CASE WHEN length(digits) = 11 AND starts_with(digits, '84') THEN '0' || substr(digits, 3) ELSE digits END AS local
  FROM d
)
SELECT tax_id, raw_phone,
       CASE WHEN length(local) IN (9, 10) AND starts_with(local, '0') THEN local ELSE '' END AS phone
FROM l
