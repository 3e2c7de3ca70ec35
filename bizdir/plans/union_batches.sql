-- Master rows then stored listing rows, aligned by name.
SELECT coalesce(tax_id, '') AS tax_id, coalesce(name, '') AS name, coalesce(founded_year, '') AS founded_year,
       coalesce(phone, '') AS phone, coalesce(email, '') AS email, coalesce(address, '') AS address,
       coalesce(industry, '') AS industry, coalesce(province, '') AS province,
       coalesce(detail_href, '') AS detail_href, coalesce(crawled_at, '') AS crawled_at, 1 AS position, seq
FROM master_snapshot
UNION ALL
SELECT coalesce(tax_id, ''), coalesce(name, ''), coalesce(founded_year, ''), coalesce(phone, ''), coalesce(email, ''),
       coalesce(address, ''), coalesce(industry, ''), coalesce(province, ''), coalesce(detail_href, ''),
       coalesce(crawled_at, ''), 2, seq
FROM listing_snapshot
