WITH first_run AS (
    SELECT user_id, count(*) AS n, sum(amount) AS spent, max(risk_score) AS max_risk_score
    FROM $previous_operational
    GROUP BY 1
),
second_run AS (
    SELECT user_id, count(*) AS n, sum(amount) AS spent, count(DISTINCT session_id) AS sessions_used
    FROM $incremental_load_times
    GROUP BY 1
    HAVING max(created_at) >= '2024-02-26'
)
SELECT user_id,
       ifnull(second_run.n, first_run.n) AS total_transactions,
       CAST(ifnull(second_run.spent, first_run.spent) AS DECIMAL(25, 2)) AS total_spent,
       max_risk_score, sessions_used
FROM first_run
FULL JOIN second_run USING (user_id)
