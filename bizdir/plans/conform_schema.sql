-- Stored listing rows in the ten-column export layout.
SELECT coalesce(tax_id, '') AS tax_id, coalesce(name, '') AS name, coalesce(founded_year, '') AS founded_year,
       coalesce(phone, '') AS phone, coalesce(email, '') AS email, coalesce(address, '') AS address,
       coalesce(industry, '') AS industry, coalesce(province, '') AS province,
       coalesce(detail_href, '') AS detail_href, coalesce(crawled_at, '') AS crawled_at
FROM listing_snapshot
