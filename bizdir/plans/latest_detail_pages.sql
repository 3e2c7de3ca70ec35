-- Latest ok page of each detail URL, by fetched_at then page_id.
SELECT url, page_id, fetched_at FROM crawl_pages
WHERE kind = 'detail' AND contains(final_url, 'directory.example') AND status NOT IN (403, 503)
  AND NOT coalesce(contains(html, 'Just a moment'), false) AND status = 200
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
