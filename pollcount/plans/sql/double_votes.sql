-- double_votes: reference SQL (DuckDB) over the election tables registered as views.
SELECT split_part(infoeleitor, ',', 1) AS code, count(*)::BIGINT AS ballots,
       min(datavoto) AS first_at, max(datavoto) AS last_at
FROM voto WHERE infoeleitor IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
