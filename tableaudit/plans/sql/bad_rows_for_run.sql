-- Bad rows of the run that stored the most (ties: smallest run_id), ordered.
WITH top AS (SELECT run_id FROM dq_bad_rows GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1)
SELECT b.* FROM dq_bad_rows b WHERE b.run_id IN (SELECT run_id FROM top)
ORDER BY b.rule_id NULLS LAST, b.primary_key NULLS LAST, b.row_json
