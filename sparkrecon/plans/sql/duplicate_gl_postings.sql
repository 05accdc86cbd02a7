SELECT entry_date, account_id, security_id, debit, credit,
       COUNT(DISTINCT gl_id) AS postings,
       list_sort(list(DISTINCT gl_id)) AS gl_ids
FROM gl_entries
GROUP BY entry_date, account_id, security_id, debit, credit
HAVING COUNT(DISTINCT gl_id) > 1
