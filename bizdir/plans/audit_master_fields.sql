-- Master cells that break the record's format rules, one row per row and field.
WITH m AS (
  SELECT coalesce(tax_id, '') AS tax_id, coalesce(phone, '') AS phone, coalesce(email, '') AS email,
         coalesce(founded_year, '') AS founded_year, coalesce(crawled_at, '') AS crawled_at
  FROM master_snapshot
)
SELECT tax_id, 'tax_id' AS field, tax_id AS value FROM m WHERE length(tax_id) < 10
UNION ALL
SELECT tax_id, 'phone', phone FROM m WHERE phone <> '' AND NOT regexp_full_match(phone, '0[0-9]{8,9}')
UNION ALL
SELECT tax_id, 'email', email FROM m WHERE email <> '' AND (email <> lower(email) OR NOT contains(email, '@'))
UNION ALL
SELECT tax_id, 'founded_year', founded_year FROM m
WHERE founded_year <> '' AND NOT regexp_full_match(founded_year, '(19|20)[0-9]{2}')
UNION ALL
SELECT tax_id, 'crawled_at', crawled_at FROM m
WHERE NOT regexp_full_match(crawled_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
