SELECT * FROM transaction_docs
