-- Branch tax IDs per parent in the deduplicated master.
WITH m AS (SELECT DISTINCT tax_id FROM master_snapshot),
b AS (SELECT substr(tax_id, 1, 10) AS parent_tax_id, tax_id FROM m WHERE regexp_full_match(tax_id, '[0-9]{10}-[0-9]{3}'))
SELECT parent_tax_id, CAST(count(*) AS BIGINT) AS branches,
       bool_or(parent_tax_id IN (SELECT tax_id FROM m)) AS parent_listed
FROM b GROUP BY 1
