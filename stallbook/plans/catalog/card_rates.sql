-- uses: page_records
-- The cards that state a VAT rate, be it null.
WITH cards AS (
    SELECT page_id, position, account, load_date, try_cast(record -> 'nmID' AS BIGINT) AS nm_id,
           list_filter(
               if(json_type(record -> 'characteristics') = 'ARRAY', json_extract(record, '$.characteristics[*]'), []),
               lambda item: (item ->> 'name') = 'Ставка НДС')[1] AS attribute
    FROM page_records WHERE feed = 'cards' AND json_type(record -> 'nmID') IN ('BIGINT', 'UBIGINT')
), firsts AS (
    SELECT *, coalesce(json_array_length(attribute -> 'value'), 0) AS value_count, attribute ->> '$.value[0]' AS text
    FROM cards
)
SELECT page_id, position, account, load_date, nm_id, if(attribute IS NULL, 0, try_cast(text AS INTEGER)) AS vat_rate
FROM firsts
WHERE value_count = 0 OR regexp_full_match(text, ' *[0-9]{1,9} *')
