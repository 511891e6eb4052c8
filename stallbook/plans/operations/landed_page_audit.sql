-- uses: page_states
SELECT page_id, feed, account, load_date, state, if(state = 'ok', len(items), 0) AS record_count FROM page_states
