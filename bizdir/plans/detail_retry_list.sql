-- Detail URLs with fetches but no ok page, and their last outcome.
WITH o AS (
  SELECT DISTINCT page_id, url, fetched_at,
    CASE WHEN NOT coalesce(contains(final_url, 'directory.example'), false) THEN 'offsite'
         WHEN coalesce(status IN (403, 503), false) OR coalesce(contains(html, 'Just a moment'), false) THEN 'blocked'
         WHEN status = 200 THEN 'ok' ELSE 'error' END AS outcome
  FROM crawl_pages WHERE kind = 'detail'
), last AS (
  SELECT url, outcome AS last_outcome, fetched_at AS last_fetched_at FROM o
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT o.url, CAST(count(DISTINCT o.page_id) AS BIGINT) AS attempts, any_value(last_outcome) AS last_outcome,
       any_value(last_fetched_at) AS last_fetched_at
FROM o JOIN last USING (url)
GROUP BY o.url HAVING NOT bool_or(o.outcome = 'ok')
