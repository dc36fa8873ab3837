SELECT DISTINCT ON (run_id, rule_id) *,
       (status IN ('pass', 'warn', 'fail', 'error')) IS TRUE AS was_executed
FROM check_results
ORDER BY run_id, rule_id, executed_at DESC, result_id DESC
