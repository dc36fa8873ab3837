SELECT _id AS source_id, rule.field, 'not_null' AS kind, CAST(NULL AS DOUBLE) AS value
FROM transaction_docs AS d,
     LATERAL (VALUES
         ('timestamp', d.timestamp IS NULL),
         ('transaction_id', transaction_id IS NULL),
         ('user_id', user_id IS NULL),
         ('amount', amount IS NULL),
         ('currency', currency IS NULL),
         ('transaction_type', transaction_type IS NULL),
         ('merchant_category', merchant_category IS NULL),
         ('merchant_name', merchant_name IS NULL),
         ('location', location IS NULL),
         ('device_info', device_info IS NULL),
         ('is_fraud', is_fraud IS NULL),
         ('risk_score', risk_score IS NULL),
         ('location.country', location IS NOT NULL AND location.country IS NULL),
         ('location.city', location IS NOT NULL AND location.city IS NULL),
         ('location.latitude', location IS NOT NULL AND location.latitude IS NULL),
         ('location.longitude', location IS NOT NULL AND location.longitude IS NULL),
         ('device_info.device_type', device_info IS NOT NULL AND device_info.device_type IS NULL),
         ('device_info.os', device_info IS NOT NULL AND device_info.os IS NULL),
         ('device_info.ip_address', device_info IS NOT NULL AND device_info.ip_address IS NULL),
         ('metadata.session_id', metadata IS NOT NULL AND metadata.session_id IS NULL),
         ('metadata.user_agent', metadata IS NOT NULL AND metadata.user_agent IS NULL)
     ) AS rule(field, is_broken)
WHERE rule.is_broken
UNION
SELECT _id, 'amount', 'range', amount FROM transaction_docs WHERE amount < 0 OR isnan(amount)
UNION
SELECT _id, 'risk_score', 'range', risk_score FROM transaction_docs
WHERE risk_score NOT BETWEEN 0 AND 1
