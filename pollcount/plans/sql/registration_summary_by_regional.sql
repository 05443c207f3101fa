-- registration_summary_by_regional: reference SQL (DuckDB) over the election tables registered as views.
WITH r AS (SELECT id, json_extract_string(regional, '$.name') AS regional_name FROM inscricao),
c AS (
  SELECT r.regional_name, count(*) AS candidates,
         count(CASE WHEN json_extract_string(i.documentos, '$[2].url') IS NOT NULL THEN 1 END) AS with_cv
  FROM inscrito i JOIN r ON r.id = i.inscricaoid
  GROUP BY r.regional_name
),
g AS (SELECT regional_name, count(*) AS registrations FROM r GROUP BY regional_name)
SELECT g.regional_name, g.registrations::BIGINT AS registrations,
       coalesce(c.candidates, 0)::BIGINT AS candidates, coalesce(c.with_cv, 0)::BIGINT AS with_cv
FROM g LEFT JOIN c ON c.regional_name IS NOT DISTINCT FROM g.regional_name
