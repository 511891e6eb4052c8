-- uses: card_rates
SELECT nm_id, vat_rate, account, page_id, load_date
FROM card_rates
QUALIFY row_number() OVER (PARTITION BY nm_id ORDER BY page_id DESC, position DESC) = 1
