-- uses: due_ledger_pages
-- Their records, with the key and the fields that summaries need read leniently.
WITH sent AS (
    SELECT page_id, resent, account, generate_subscripts(items, 1) AS position, unnest(items) AS record
    FROM due_ledger_pages
), typed AS (
    SELECT *,
           list_transform(
               json_extract(record, ['realizationreport_id', 'rrd_id', 'nm_id', 'ppvz_for_pay', 'delivery_rub',
                                     'penalty', 'deduction', 'storage_fee', 'acceptance']),
               lambda v: CASE WHEN json_type(v) <> 'VARCHAR'
                                OR regexp_full_match(v ->> '$', ' *-?[0-9]+([.,][0-9]+)? *')
                              THEN try_cast(replace(v ->> '$', ',', '.') AS DECIMAL(38, 15)) END) AS numbers,
           list_transform(
               json_extract(record, ['srid', 'doc_type_name', 'bonus_type_name']),
               lambda v: CASE WHEN json_type(v) NOT IN ('ARRAY', 'OBJECT') THEN v ->> '$' END) AS texts
    FROM sent
)
SELECT page_id, resent, position, account,
       try_cast(numbers[1] AS INTEGER) AS realizationreport_id, try_cast(numbers[2] AS BIGINT) AS rrd_id,
       texts[1] AS srid, texts[2] AS doc_type_name, texts[3] AS bonus_type_name,
       try_cast(regexp_extract(record ->> 'date_from', '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS date_from,
       try_cast(numbers[3] AS BIGINT) AS nm_id,
       try_cast(numbers[4] AS DECIMAL(12, 2)) AS ppvz_for_pay, try_cast(numbers[5] AS DECIMAL(12, 2)) AS delivery_rub,
       try_cast(numbers[6] AS DECIMAL(12, 2)) AS penalty, try_cast(numbers[7] AS DECIMAL(12, 2)) AS deduction,
       try_cast(numbers[8] AS DECIMAL(12, 2)) AS storage_fee, try_cast(numbers[9] AS DECIMAL(12, 2)) AS acceptance,
       length(account) <= 50
           AND (realizationreport_id IS NOT NULL OR coalesce(record ->> 'realizationreport_id', '') = '')
           AND (rrd_id IS NOT NULL OR coalesce(record ->> 'rrd_id', '') = '')
           AND (srid IS NOT NULL OR (record ->> 'srid') IS NULL) AS is_storable
FROM typed
