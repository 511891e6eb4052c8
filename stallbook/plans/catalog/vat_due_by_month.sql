-- uses: card_rates, ledger_lines
WITH histories AS (
    SELECT nm_id, list({'day': load_date, 'rate': vat_rate} ORDER BY load_date, page_id, position) AS cards
    FROM card_rates GROUP BY nm_id
), months AS (
    SELECT account, month_start,
           coalesce(list_filter(cards, lambda card: card.day <= date_from)[-1], cards[1]).rate AS vat_rate,
           coalesce(sum(sign * retail_amount), 0)::DECIMAL(22, 2) AS gross
    FROM ledger_lines LEFT JOIN histories USING (nm_id)
    WHERE date_from IS NOT NULL AND sign <> 0
    GROUP BY 1, 2, 3
)
SELECT *, round((gross::DOUBLE * vat_rate / (100 + vat_rate))::DECIMAL(30, 7), 2)::DECIMAL(22, 2) AS vat FROM months
