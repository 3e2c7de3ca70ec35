-- The 20 URLs fetched most often (distinct fetches), with their ok fetches.
WITH p AS (SELECT DISTINCT page_id, url, kind, html, final_url, status FROM crawl_pages),
o AS (
  SELECT url,
    CASE WHEN kind = 'listing' THEN coalesce(contains(html, 'hsdn'), false)
         WHEN kind = 'detail' THEN coalesce(contains(final_url, 'directory.example'), false)
              AND NOT coalesce(status IN (403, 503), false) AND NOT coalesce(contains(html, 'Just a moment'), false)
              AND coalesce(status = 200, false)
         ELSE false END AS ok
  FROM p
)
SELECT url, CAST(count(*) AS BIGINT) AS fetches, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS ok
FROM o GROUP BY url ORDER BY fetches DESC, url LIMIT 20
