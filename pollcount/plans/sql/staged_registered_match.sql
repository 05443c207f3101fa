-- staged_registered_match: reference SQL (DuckDB) over the election tables registered as views.
WITH s AS (
  SELECT upper(regexp_replace(regexp_replace(nome_do_candidato, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key, count(*) AS staged
  FROM conferir WHERE nome_do_candidato IS NOT NULL GROUP BY 1
),
r AS (SELECT upper(regexp_replace(regexp_replace(nome, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key, count(*) AS registered FROM inscrito WHERE nome IS NOT NULL GROUP BY 1)
SELECT s.name_key, s.staged::BIGINT AS staged, coalesce(r.registered, 0)::BIGINT AS registered
FROM s LEFT JOIN r USING (name_key)
