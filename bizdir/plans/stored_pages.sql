-- One row per distinct stored fetch; copies of a page_id are identical.
SELECT page_id, url, html, kind, province_key, page_num, final_url, status, fetched_at
FROM crawl_pages QUALIFY row_number() OVER (PARTITION BY page_id) = 1
