WITH loads AS (SELECT DISTINCT price_date, security_id, loaded_at, close_price FROM internal_prices),
gaps AS (SELECT *, LAG(loaded_at) OVER (ORDER BY loaded_at) AS before FROM loads),
numbered AS (SELECT *, SUM(CASE WHEN before IS NULL OR loaded_at - before >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER (ORDER BY loaded_at) AS run FROM gaps),
runs AS (SELECT MIN(loaded_at) AS started_at, MAX(loaded_at) AS ended_at, COUNT(*) AS loads, MAX(price_date) AS price_date FROM numbered GROUP BY run),
due AS (SELECT DISTINCT started_at, ended_at, price_date, security_id FROM runs JOIN vendor_prices USING (price_date)),
open AS (SELECT started_at, COUNT(*) AS missing FROM due d WHERE (
    SELECT arg_max(CASE WHEN close_price IS NULL THEN 0 ELSE 1 END, loaded_at) FROM loads l
    WHERE l.price_date = d.price_date AND l.security_id = d.security_id AND l.loaded_at <= d.ended_at) IS DISTINCT FROM 1 GROUP BY ALL)
SELECT started_at, ended_at, loads, price_date, COALESCE(missing, 0) AS missing, CASE WHEN missing > 0 THEN 'INCOMPLETE' ELSE 'COMPLETE' END AS status
FROM runs LEFT JOIN open USING (started_at)
