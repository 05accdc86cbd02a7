-- The three code columns as rows, so that one rule covers them all.
WITH codes AS (
    SELECT security_id, name, trim(value) AS value
    FROM (SELECT security_id, asset_class, currency, exchange FROM securities_master)
    UNPIVOT (value FOR name IN (asset_class, currency, exchange))
    WHERE trim(value) <> ''
),
spelling AS (
    SELECT name, lower(value) AS folded, value FROM codes GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name, lower(value) ORDER BY count(*) DESC, value) = 1
),
found AS (
    SELECT security_id, name, count(DISTINCT lower(value)) AS n, min(lower(value)) AS folded FROM codes GROUP BY ALL
),
named AS (SELECT f.security_id, f.name, f.n, s.value FROM found f JOIN spelling s USING (name, folded))
SELECT m.security_id, min(m.security_name) FILTER (trim(m.security_name) <> ''),
       (SELECT value FROM named x WHERE x.security_id = m.security_id AND name = 'asset_class' AND n = 1),
       (SELECT value FROM named x WHERE x.security_id = m.security_id AND name = 'currency' AND n = 1),
       (SELECT value FROM named x WHERE x.security_id = m.security_id AND name = 'exchange' AND n = 1),
       coalesce((SELECT list(name ORDER BY name) FROM named x WHERE x.security_id = m.security_id AND n > 1), [])
FROM securities_master m GROUP BY m.security_id
