-- uses: supply_orders
SELECT * FROM supply_orders WHERE account = 'Зорвина' AND supply_id = 'SUP-7100'
