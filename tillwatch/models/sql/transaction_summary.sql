SELECT * FROM $summary_breakdowns
WHERE summary_type IN ('overall', 'by_currency', 'by_country')
