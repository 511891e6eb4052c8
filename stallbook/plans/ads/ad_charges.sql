-- Dated charges, split by how they were paid.
SELECT advert_id, date,
       if(payment_type NOT IN ('Бонусы', 'Кэшбэк'), upd_sum, 0) AS cash,
       if(payment_type IN ('Бонусы', 'Кэшбэк'), upd_sum, 0) AS non_cash
FROM advert_spend
WHERE date IS NOT NULL
