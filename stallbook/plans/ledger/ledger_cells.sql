-- uses: page_records
-- One row per field of each weekly settlement record, read as text and as a number.
WITH cells AS (
    SELECT page_id, position, account, load_date, period_start, period_end, key AS field, type,
           CASE WHEN type NOT IN ('OBJECT', 'ARRAY') THEN value ->> '$' END AS text
    FROM (SELECT * FROM page_records WHERE feed = 'ledger'), json_each(record)
), spelled AS (
    SELECT *, CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(text, ' *-?[0-9]+([.,][0-9]+)? *')
                   THEN replace(trim(text), ',', '.') END AS digits
    FROM cells
)
SELECT *, try_cast(digits AS DECIMAL(38, 12)) AS number,
       try_cast(round(try_cast(digits AS DECIMAL(38, 12)), 2) AS DECIMAL(12, 2)) AS amount
FROM spelled
