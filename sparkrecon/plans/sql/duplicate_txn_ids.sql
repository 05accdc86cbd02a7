SELECT txn_id, COUNT(*) AS rows FROM txns GROUP BY txn_id HAVING COUNT(*) > 1
