WITH registered AS (
    SELECT nullif(trim(regexp_replace(lower(strip_accents(c.nome)), '\s+', ' ', 'g')), '') AS name, nullif(trim(regexp_replace(lower(strip_accents(i.nome)), '\s+', ' ', 'g')), '') AS slate, count(*) AS n,
           arg_max(c.documentos ->> '$[0].url', c.id) FILTER (WHERE c.documentos ->> '$[0].url' IS NOT NULL) AS foto,
           arg_max(c.documentos ->> '$[2].url', c.id) FILTER (WHERE c.documentos ->> '$[2].url' IS NOT NULL) AS curriculo
    FROM inscrito c JOIN inscricao i ON i.id = c.inscricaoid GROUP BY 1, 2)
SELECT s.*, coalesce(r.n, 0) AS registered, r.foto, r.curriculo
FROM conferir_inscrito s
LEFT JOIN registered r ON r.name = nullif(trim(regexp_replace(lower(strip_accents(s.nome_do_candidato)), '\s+', ' ', 'g')), '') AND r.slate = nullif(trim(regexp_replace(lower(strip_accents(s.nome_da_chapa)), '\s+', ' ', 'g')), '')
