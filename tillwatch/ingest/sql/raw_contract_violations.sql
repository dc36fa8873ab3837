-- A number overflows from the point where it would round up to one digit too many.
SELECT DISTINCT _id AS source_id, rule.field, rule.reason
FROM transaction_docs AS d,
     LATERAL (VALUES
         ('timestamp', 'missing', d.timestamp IS NULL),
         ('_id', 'too_long', length(_id) > 255),
         ('transaction_id', 'too_long', length(transaction_id) > 100),
         ('user_id', 'too_long', length(user_id) > 100),
         ('currency', 'too_long', length(currency) > 10),
         ('transaction_type', 'too_long', length(transaction_type) > 50),
         ('merchant_category', 'too_long', length(merchant_category) > 100),
         ('merchant_name', 'too_long', length(merchant_name) > 255),
         ('amount', 'overflow', isnan(amount) OR abs(amount) > 9999999999999.995e0),
         ('risk_score', 'overflow', isnan(risk_score) OR abs(risk_score) >= 99.9995e0)
     ) AS rule(field, reason, is_broken)
WHERE rule.is_broken
