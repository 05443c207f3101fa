-- candidate_on_multiple_slates: reference SQL (DuckDB) over the election tables registered as views.
SELECT upper(regexp_replace(regexp_replace(nome, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key, count(DISTINCT inscricaoid)::BIGINT AS registrations,
       count(*)::BIGINT AS entries
FROM inscrito WHERE nome IS NOT NULL AND inscricaoid IN (SELECT id FROM inscricao)
GROUP BY 1 HAVING count(DISTINCT inscricaoid) >= 2
