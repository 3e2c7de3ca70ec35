-- Last checkpoint row per tax ID by seq, conformed to the ten export columns.
SELECT coalesce(tax_id, '') AS tax_id, '' AS name, coalesce(founded_year, '') AS founded_year,
       coalesce(phone, '') AS phone, coalesce(email, '') AS email, '' AS address,
       coalesce(industry, '') AS industry, '' AS province, '' AS detail_href, '' AS crawled_at
FROM enrich_checkpoint
QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY seq.batch_no DESC NULLS LAST,
  seq.province_rank DESC NULLS LAST, seq.page_num DESC NULLS LAST, seq.item_pos DESC NULLS LAST) = 1
