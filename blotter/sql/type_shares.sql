-- layers: insight
g AS (SELECT primary_type, count(*) AS count FROM ins GROUP BY primary_type),
tot AS (SELECT sum(count) AS n, count(*) AS k FROM g),
top AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, primary_type) AS INTEGER) AS rank, primary_type, count,
               100.0 * count / (SELECT n FROM tot) AS share_pct FROM g ORDER BY count DESC, primary_type LIMIT 10)
SELECT rank, primary_type, CAST(count AS BIGINT) AS count, share_pct, sum(share_pct) OVER () AS joint_share_pct,
       CAST((SELECT k FROM tot) AS BIGINT) AS type_count
FROM top ORDER BY rank
