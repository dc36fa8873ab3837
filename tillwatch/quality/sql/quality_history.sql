SELECT run_id, relation,
       max(executed_at) AS finished_at,
       count(*) FILTER (was_executed) AS executed,
       count(*) FILTER (status = 'pass') AS passed,
       count(*) FILTER (NOT was_executed) AS skipped,
       CAST(ifnull(sum(failures) FILTER (was_executed), 0) AS BIGINT) AS total_failures,
       passed / nullif(executed, 0) AS pass_rate,
       pass_rate >= 0.95 AS meets_target
FROM $last_check_attempts
LEFT JOIN check_rules USING (rule_id)
GROUP BY 1, 2
