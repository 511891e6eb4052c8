-- uses: page_states
-- One row per record of a good page.
SELECT page_id, feed, account, load_date, period_start, period_end,
       (generate_subscripts(items, 1) - 1)::INTEGER AS position, unnest(items) AS record
FROM page_states
WHERE state = 'ok'
