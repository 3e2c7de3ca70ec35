-- Last whole stored listing row per tax ID by seq (NULL seq fields first).
SELECT coalesce(tax_id, '') AS tax_id, coalesce(name, '') AS name, coalesce(founded_year, '') AS founded_year,
       coalesce(phone, '') AS phone, coalesce(email, '') AS email, coalesce(address, '') AS address,
       coalesce(industry, '') AS industry, coalesce(province, '') AS province,
       coalesce(detail_href, '') AS detail_href, coalesce(crawled_at, '') AS crawled_at
FROM listing_snapshot
QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY seq.batch_no DESC NULLS LAST,
  seq.province_rank DESC NULLS LAST, seq.page_num DESC NULLS LAST, seq.item_pos DESC NULLS LAST) = 1
