SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER best_first AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS code_points,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
