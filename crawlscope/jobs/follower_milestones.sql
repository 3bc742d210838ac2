WITH f AS (SELECT * FROM (SELECT DISTINCT * FROM followers) WHERE followers IS NOT NULL),
s AS (SELECT account_id, min(day) AS start FROM f GROUP BY 1),
t AS (SELECT unnest([10, 50, 100]) AS target)
SELECT f.account_id, CAST(t.target AS BIGINT) AS target, min(f.day) AS reached_on, CAST(min(f.day) - s.start AS INTEGER) AS days_to_reach
FROM f JOIN s USING (account_id) JOIN t ON f.followers >= t.target GROUP BY f.account_id, t.target, s.start
