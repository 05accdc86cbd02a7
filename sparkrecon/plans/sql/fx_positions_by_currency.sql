-- Units held at the end of each trade date: the sum of everything moved up to then.
WITH opening AS (SELECT min(statement_date) AS day FROM custody_positions),
days AS (SELECT DISTINCT txn_date AS day FROM txns WHERE txn_date > (SELECT day FROM opening)),
moves AS (
    SELECT security_id, statement_date AS day, coalesce(quantity, 0) AS units
    FROM (SELECT DISTINCT * FROM custody_positions) WHERE statement_date = (SELECT day FROM opening)
    UNION ALL
    SELECT security_id, txn_date,
           coalesce(abs(quantity), 0) * CASE upper(trim(txn_type)) WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1
                                        WHEN 'TRANSFER' THEN coalesce(sign(amount), 0) ELSE 0 END
    FROM (SELECT DISTINCT * FROM txns) WHERE txn_date > (SELECT day FROM opening)
),
currencies AS (
    SELECT security_id, min(currency) AS currency FROM securities_master
    GROUP BY security_id HAVING count(DISTINCT currency) = 1
),
daily AS (SELECT security_id, day, sum(units) AS units FROM moves WHERE security_id IS NOT NULL GROUP BY ALL)
SELECT d.day AS position_date, m.security_id, any_value(c.currency) AS currency, CAST(sum(m.units) AS BIGINT) AS units
FROM days d JOIN daily m ON m.day <= d.day LEFT JOIN currencies c ON c.security_id = m.security_id
GROUP BY d.day, m.security_id HAVING sum(m.units) <> 0
