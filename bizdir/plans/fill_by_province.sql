-- Fill counts and whole percents per province of the deduplicated master.
WITH m AS (
  SELECT * FROM master_snapshot
  QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY seq.batch_no DESC NULLS LAST,
    seq.province_rank DESC NULLS LAST, seq.page_num DESC NULLS LAST, seq.item_pos DESC NULLS LAST) = 1
),
cells AS (
  SELECT province, c."column", c.v FROM m,
  LATERAL (VALUES ('tax_id', tax_id), ('name', name), ('address', address), ('founded_year', founded_year),
                  ('phone', phone), ('email', email), ('industry', industry)) AS c("column", v)
)
SELECT coalesce(province, '') AS province, "column", CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT regexp_matches(coalesce(v, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$')) AS BIGINT) AS filled,
       CAST(round_even(count(*) FILTER (WHERE NOT regexp_matches(coalesce(v, ''), '^[\t-\r\x1c-\x1f\x85\p{Z}]*$')) / count(*) * 100, 0) AS INTEGER) AS percent
FROM cells GROUP BY 1, 2
