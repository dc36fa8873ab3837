SELECT timestamp AS time, count(*) AS transactions
FROM transactions_raw
WHERE timestamp BETWEEN TIMESTAMP '2024-02-29' AND TIMESTAMP '2024-03-01'
GROUP BY 1
ORDER BY 1
