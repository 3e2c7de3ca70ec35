-- Old master rows then stored listing rows; the last row per tax ID stays whole.
WITH u AS (
  SELECT *, 1 AS position FROM master_snapshot
  UNION ALL BY NAME
  SELECT *, 2 AS position FROM listing_snapshot
)
SELECT coalesce(tax_id, '') AS tax_id, coalesce(name, '') AS name, coalesce(founded_year, '') AS founded_year,
       coalesce(phone, '') AS phone, coalesce(email, '') AS email, coalesce(address, '') AS address,
       coalesce(industry, '') AS industry, coalesce(province, '') AS province,
       coalesce(detail_href, '') AS detail_href, coalesce(crawled_at, '') AS crawled_at
FROM u
QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY position DESC, seq.batch_no DESC NULLS LAST,
  seq.province_rank DESC NULLS LAST, seq.page_num DESC NULLS LAST, seq.item_pos DESC NULLS LAST) = 1
