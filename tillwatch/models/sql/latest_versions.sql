SELECT *, is_valid_transaction_id AND is_valid_user_id AND is_valid_amount AS is_valid
FROM (
    SELECT DISTINCT ON (transaction_id) *
    FROM $cleaned_versions
    ORDER BY transaction_id, transaction_timestamp DESC, source_id DESC
)
