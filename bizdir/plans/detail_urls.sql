-- Detail page URL of every stored master row.
SELECT coalesce(tax_id, '') AS tax_id, coalesce(detail_href, '') AS detail_href,
       CASE WHEN trim(coalesce(detail_href, ''), '/') = '' THEN ''
            ELSE 'https://directory.example/' || trim(detail_href, '/') END AS url
FROM master_snapshot
