-- Distinct fetches per day, kind and outcome.
WITH p AS (SELECT DISTINCT * FROM crawl_pages),
o AS (
  SELECT page_id, kind, CAST(fetched_at AS DATE) AS day,
    CASE WHEN kind = 'listing' THEN
           CASE WHEN contains(html, 'hsdn') THEN 'ok'
                WHEN regexp_matches(regexp_extract(coalesce(html, ''), '(?is)<title\b[^>]*>(.*?)</title', 1),
                                    'Just a moment|Verify|Checking|Attention Required') THEN 'challenge'
                ELSE 'incomplete' END
         WHEN kind = 'detail' THEN
           CASE WHEN NOT coalesce(contains(final_url, 'directory.example'), false) THEN 'offsite'
                WHEN coalesce(status IN (403, 503), false) OR coalesce(contains(html, 'Just a moment'), false) THEN 'blocked'
                WHEN status = 200 THEN 'ok' ELSE 'error' END
    END AS outcome
  FROM p
)
SELECT day, kind, outcome, CAST(count(DISTINCT page_id) AS BIGINT) AS pages FROM o GROUP BY ALL
