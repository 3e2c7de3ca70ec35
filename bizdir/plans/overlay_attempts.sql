-- Master rows with non-empty values of the last checkpoint row per tax ID laid over them.
WITH c AS (
  SELECT * FROM enrich_checkpoint
  QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY seq.batch_no DESC NULLS LAST,
    seq.province_rank DESC NULLS LAST, seq.page_num DESC NULLS LAST, seq.item_pos DESC NULLS LAST) = 1
)
SELECT coalesce(m.tax_id, '') AS tax_id, coalesce(m.name, '') AS name,
  CASE WHEN coalesce(c.founded_year, '') <> '' THEN c.founded_year ELSE coalesce(m.founded_year, '') END AS founded_year,
  CASE WHEN coalesce(c.phone, '') <> '' THEN c.phone ELSE coalesce(m.phone, '') END AS phone,
  CASE WHEN coalesce(c.email, '') <> '' THEN c.email ELSE coalesce(m.email, '') END AS email,
  coalesce(m.address, '') AS address,
  CASE WHEN coalesce(c.industry, '') <> '' THEN c.industry ELSE coalesce(m.industry, '') END AS industry,
  coalesce(m.province, '') AS province, coalesce(m.detail_href, '') AS detail_href,
  coalesce(m.crawled_at, '') AS crawled_at
FROM master_snapshot m LEFT JOIN c ON c.tax_id = m.tax_id
