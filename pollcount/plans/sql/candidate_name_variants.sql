-- candidate_name_variants: reference SQL (DuckDB) over the election tables registered as views.
SELECT inscricaoid, upper(regexp_replace(regexp_replace(nome, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key, count(*)::BIGINT AS entries,
       count(DISTINCT nome)::BIGINT AS spellings
FROM inscrito WHERE nome IS NOT NULL AND inscricaoid IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
