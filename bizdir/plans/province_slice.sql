-- Stored listing rows of the default provinces, by exact label.
SELECT tax_id, name, founded_year, phone, email, address, industry, province, detail_href, crawled_at, seq
FROM listing_snapshot WHERE province IN ('Lam Giang', 'TP. Thuận Hải')
