-- Listing page numbers below each province's highest stored page without a usable copy.
WITH l AS (
  SELECT province_key, page_num, bool_or(coalesce(contains(html, 'hsdn'), false)) AS ok
  FROM crawl_pages WHERE kind = 'listing' AND province_key IS NOT NULL AND page_num IS NOT NULL
  GROUP BY ALL
), n AS (
  SELECT province_key, CAST(unnest(generate_series(1, max(page_num))) AS INTEGER) AS page_num FROM l GROUP BY 1
)
SELECT n.province_key, n.page_num, CASE WHEN l.ok IS NULL THEN 'absent' ELSE 'bad' END AS status
FROM n LEFT JOIN l USING (province_key, page_num) WHERE NOT coalesce(l.ok, false)
