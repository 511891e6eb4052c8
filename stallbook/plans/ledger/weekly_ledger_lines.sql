-- uses: due_ledger_records
-- The lines that the weekly load stores.
SELECT * FROM due_ledger_records
WHERE is_storable
QUALIFY row_number() OVER (
    PARTITION BY realizationreport_id, rrd_id, srid ORDER BY page_id DESC, resent DESC, position DESC) = 1
