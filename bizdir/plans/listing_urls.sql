-- Listing page URLs of each enabled province for pages 1 to 5.
SELECT province_key, CAST(n AS INTEGER) AS page_num,
       CASE WHEN n = 1 THEN 'https://directory.example' || path
            ELSE 'https://directory.example' || path || '/page-' || CAST(n AS VARCHAR) END AS url
FROM province_settings, range(1, 6) AS r(n) WHERE enabled
