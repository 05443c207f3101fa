-- segment_turnout: reference SQL (DuckDB) over the election tables registered as views.
WITH r AS (
  SELECT CASE WHEN len(string_split(infoeleitor, ',')) >= 3 THEN split_part(infoeleitor, ',', 3) END AS segment, count(*) AS voters, count(CASE WHEN temimpedimento = false THEN 1 END) AS eligible,
         count(CASE WHEN votou THEN 1 END) AS voted, 0 AS "cast"
  FROM eleitor GROUP BY 1
),
v AS (SELECT CASE WHEN len(string_split(infoeleitor, ',')) >= 3 THEN split_part(infoeleitor, ',', 3) END AS segment, 0 AS voters, 0 AS eligible, 0 AS voted, count(*) AS "cast" FROM voto GROUP BY 1)
SELECT segment, sum(voters)::BIGINT AS voters, sum(eligible)::BIGINT AS eligible,
       sum(voted)::BIGINT AS voted, sum("cast")::BIGINT AS "cast"
FROM (SELECT * FROM r UNION ALL SELECT * FROM v) x
GROUP BY segment
