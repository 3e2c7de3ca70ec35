-- First listing page per enabled province.
WITH s AS (SELECT province, count(*) AS stored FROM listing_snapshot GROUP BY 1)
SELECT p.province_key,
  CAST(CASE WHEN p.start_page > 1 THEN p.start_page
            WHEN c.next_page IS NOT NULL AND coalesce(s.stored, 0) > 0 THEN c.next_page
            ELSE 1 END AS INTEGER) AS first_page
FROM province_settings p LEFT JOIN cursor_state c USING (province_key) LEFT JOIN s USING (province)
WHERE p.enabled
