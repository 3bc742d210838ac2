SELECT f.account_id, f.day, f.followers, f.followers - g.followers AS delta, (f.followers - g.followers) < 0 AS fell
FROM (SELECT DISTINCT * FROM followers) f LEFT JOIN (SELECT DISTINCT * FROM followers) g ON g.account_id = f.account_id AND g.day = f.day - INTERVAL 1 DAY
