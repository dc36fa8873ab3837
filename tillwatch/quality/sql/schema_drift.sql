WITH members AS (
    SELECT line_id, export_date >= DATE '2023-12-28' AS is_after, m.key, m.value, m.type
    FROM document_export, json_each(TRY_CAST(line AS JSON)) AS m
    WHERE json_type(TRY_CAST(line AS JSON)) = 'OBJECT'
),
paths AS (
    SELECT line_id, is_after, key AS path, type FROM members
    UNION ALL
    SELECT line_id, is_after, members.key || '.' || child.key, child.type
    FROM members, json_each(members.value) AS child
    WHERE members.type = 'OBJECT'
),
typed AS (
    SELECT *, CASE
                  WHEN type = 'VARCHAR' THEN 'string'
                  WHEN type IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(type)
                  ELSE 'number'
              END AS type_name
    FROM paths
    WHERE type <> 'NULL'
),
compared AS (
    SELECT path,
           string_agg(DISTINCT type_name, ',' ORDER BY type_name) FILTER (NOT is_after) AS types_before,
           string_agg(DISTINCT type_name, ',' ORDER BY type_name) FILTER (is_after) AS types_after,
           count(DISTINCT line_id) FILTER (NOT is_after) AS lines_before,
           count(DISTINCT line_id) FILTER (is_after) AS lines_after
    FROM typed
    GROUP BY path
)
SELECT path,
       CASE
           WHEN lines_before = 0 THEN 'added'
           WHEN lines_after = 0 THEN 'removed'
           WHEN types_before = types_after THEN 'unchanged'
           ELSE 'retyped'
       END AS change,
       * EXCLUDE (path)
FROM compared
