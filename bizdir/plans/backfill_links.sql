-- Master links, taken from the last listing row per tax ID only when no master row has one.
WITH gate AS (SELECT bool_or(coalesce(detail_href, '') <> '') AS has_link FROM master_snapshot),
l AS (
  SELECT tax_id, coalesce(detail_href, '') AS link FROM listing_snapshot
  QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY seq.batch_no DESC NULLS LAST,
    seq.province_rank DESC NULLS LAST, seq.page_num DESC NULLS LAST, seq.item_pos DESC NULLS LAST) = 1
)
SELECT coalesce(m.tax_id, '') AS tax_id,
       CASE WHEN gate.has_link THEN coalesce(m.detail_href, '') ELSE coalesce(l.link, '') END AS detail_href
FROM master_snapshot m CROSS JOIN gate LEFT JOIN l ON l.tax_id = m.tax_id
