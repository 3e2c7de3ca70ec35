-- Per province of the deduplicated master: companies, linked, fetched and ok detail pages.
WITH m AS (
  SELECT coalesce(province, '') AS province, coalesce(detail_href, '') AS detail_href,
         CASE WHEN trim(coalesce(detail_href, ''), '/') = '' THEN ''
              ELSE 'https://directory.example/' || trim(detail_href, '/') END AS url
  FROM master_snapshot
  QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY seq.batch_no DESC NULLS LAST,
    seq.province_rank DESC NULLS LAST, seq.page_num DESC NULLS LAST, seq.item_pos DESC NULLS LAST) = 1
), d AS (
  SELECT url, bool_or(coalesce(contains(final_url, 'directory.example'), false)
                      AND NOT coalesce(status IN (403, 503), false)
                      AND NOT coalesce(contains(html, 'Just a moment'), false) AND status = 200) AS ok
  FROM crawl_pages WHERE kind = 'detail' GROUP BY url
)
SELECT province, CAST(count(*) AS BIGINT) AS companies,
       CAST(count(*) FILTER (WHERE detail_href <> '') AS BIGINT) AS linked,
       CAST(count(*) FILTER (WHERE d.ok IS NOT NULL) AS BIGINT) AS fetched,
       CAST(count(*) FILTER (WHERE coalesce(d.ok, false)) AS BIGINT) AS ok
FROM m LEFT JOIN d USING (url) GROUP BY province
