-- turnout_by_segment_and_region: reference SQL (DuckDB) over the election tables registered as views.
WITH r AS (
  SELECT split_part(infoeleitor, ',', 2) AS region,
         CASE WHEN len(string_split(infoeleitor, ',')) >= 3 THEN split_part(infoeleitor, ',', 3) END AS segment,
         1 AS voter, CASE WHEN temimpedimento = false THEN 1 ELSE 0 END AS eligible,
         CASE WHEN votou THEN 1 ELSE 0 END AS voted, 0 AS c
  FROM eleitor
  UNION ALL
  SELECT split_part(infoeleitor, ',', 2),
         CASE WHEN len(string_split(infoeleitor, ',')) >= 3 THEN split_part(infoeleitor, ',', 3) END,
         0, 0, 0, 1
  FROM voto
)
SELECT u.uf, r.segment, sum(voter)::BIGINT AS voters, sum(eligible)::BIGINT AS eligible,
       sum(voted)::BIGINT AS voted, sum(c)::BIGINT AS "cast",
       CASE WHEN sum(eligible) = 0 THEN 0.0 ELSE sum(c)::DOUBLE / sum(eligible)::DOUBLE * 100 END AS turnout
FROM r JOIN uf u ON u.uf = r.region
GROUP BY u.uf, r.segment
