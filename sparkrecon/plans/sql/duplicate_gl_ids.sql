SELECT gl_id, COUNT(*) AS rows FROM gl_entries GROUP BY gl_id HAVING COUNT(*) > 1
