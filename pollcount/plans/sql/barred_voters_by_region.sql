-- barred_voters_by_region: reference SQL (DuckDB) over the election tables registered as views.
SELECT split_part(infoeleitor, ',', 2) AS region, count(*)::BIGINT AS voters,
       count(CASE WHEN temimpedimento THEN 1 END)::BIGINT AS barred,
       count(CASE WHEN temimpedimento = false THEN 1 END)::BIGINT AS unbarred,
       count(CASE WHEN temimpedimento IS NULL THEN 1 END)::BIGINT AS unknown
FROM eleitor
GROUP BY 1
