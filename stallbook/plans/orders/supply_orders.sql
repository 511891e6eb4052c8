-- uses: page_records
SELECT page_id, position,
       CASE WHEN json_type(record -> 'account') = 'VARCHAR' THEN record ->> 'account' END AS account,
       CASE WHEN json_type(record -> 'supply_id') = 'VARCHAR' THEN record ->> 'supply_id' END AS supply_id,
       CASE WHEN json_type(record -> 'order_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record -> 'order_id' AS BIGINT) END AS order_id
FROM page_records
WHERE feed = 'supply_orders'
