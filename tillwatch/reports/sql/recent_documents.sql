SELECT CAST(row_number() OVER (ORDER BY timestamp DESC NULLS LAST, _id DESC) AS INTEGER) AS position,
       * EXCLUDE (_id, stored_at)
FROM (SELECT DISTINCT ON (_id) * FROM transaction_docs)
QUALIFY position <= 10
