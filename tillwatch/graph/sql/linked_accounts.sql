WITH RECURSIVE operational AS $operational_transactions,
uses AS (
    SELECT * FROM (SELECT DISTINCT user_id, ip_address FROM operational WHERE ip_address <> '')
    QUALIFY count(*) OVER (PARTITION BY ip_address) <= 10
),
links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM uses AS a JOIN uses AS b USING (ip_address)
),
reach(user_id, origin) AS (
    SELECT user_id, user_id FROM operational
    UNION
    SELECT other, origin FROM reach JOIN links ON one = user_id WHERE origin < other
),
members AS (SELECT user_id, min(origin) AS network_id FROM reach GROUP BY 1),
networks AS (
    SELECT network_id,
           count(DISTINCT user_id) AS network_users,
           count(*) AS network_transactions,
           count(*) FILTER (is_fraud) AS network_fraud_transactions
    FROM operational JOIN members USING (user_id)
    GROUP BY 1
)
SELECT * FROM members JOIN networks USING (network_id)
