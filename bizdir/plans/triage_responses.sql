-- offsite, blocked, ok or error per distinct detail response.
SELECT page_id, url,
  CASE WHEN NOT coalesce(contains(final_url, 'directory.example'), false) THEN 'offsite'
       WHEN coalesce(status IN (403, 503), false) OR coalesce(contains(html, 'Just a moment'), false) THEN 'blocked'
       WHEN status = 200 THEN 'ok'
       ELSE 'error' END AS outcome
FROM (SELECT DISTINCT page_id, url, html, final_url, status FROM crawl_pages WHERE kind = 'detail')
