-- Stored page rows that break the page schema, with the first broken rule.
SELECT page_id, reason FROM (
  SELECT page_id,
    CASE WHEN url IS NULL OR NOT starts_with(url, 'https://') THEN 'url'
         WHEN kind IS NULL OR kind NOT IN ('listing', 'detail') THEN 'kind'
         WHEN kind = 'listing' AND (province_key IS NULL OR page_num IS NULL OR page_num < 1) THEN 'position'
         WHEN status IS NULL OR status < 100 OR status > 599 THEN 'status'
         WHEN html IS NULL AND status = 200 THEN 'body'
    END AS reason
  FROM crawl_pages
) WHERE reason IS NOT NULL
