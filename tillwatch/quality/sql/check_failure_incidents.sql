-- Failures belong to the same incident if the same pass is the next one after them.
WITH attempts AS (
    SELECT *, min(if(status = 'pass', {'time': executed_at, 'id': result_id}, NULL)) OVER (
                  PARTITION BY rule_id ORDER BY executed_at DESC, result_id DESC
              ) AS next_pass
    FROM $last_check_attempts
    WHERE was_executed
)
SELECT rule_id,
       first(result_id ORDER BY executed_at, result_id) AS first_result_id,
       min(executed_at) AS started_at,
       max(executed_at) AS last_failed_at,
       min(next_pass.time) AS resolved_at,
       count(*) AS failed_runs,
       max(failures) AS max_failures
FROM attempts
WHERE status <> 'pass'
GROUP BY rule_id, next_pass
