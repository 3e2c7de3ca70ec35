-- Deduplicated master companies not settled and with a link.
WITH m AS (
  SELECT tax_id, coalesce(detail_href, '') AS detail_href FROM master_snapshot
  QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY seq.batch_no DESC NULLS LAST, seq.province_rank DESC NULLS LAST, seq.page_num DESC NULLS LAST, seq.item_pos DESC NULLS LAST) = 1
), settled AS (
  SELECT tax_id FROM enrich_checkpoint GROUP BY tax_id
  HAVING NOT bool_or(regexp_matches(coalesce(phone, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$') AND regexp_matches(coalesce(email, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$'))
)
SELECT tax_id, detail_href FROM m WHERE detail_href <> '' AND tax_id NOT IN (SELECT tax_id FROM settled)
