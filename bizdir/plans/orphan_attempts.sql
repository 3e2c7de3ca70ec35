-- Checkpoint keys that no stored master row has.
SELECT tax_id, CAST(count(*) AS BIGINT) AS rows FROM enrich_checkpoint
WHERE tax_id NOT IN (SELECT tax_id FROM master_snapshot WHERE tax_id IS NOT NULL) GROUP BY tax_id
