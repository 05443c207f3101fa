-- ballot_choice_class: reference SQL (DuckDB) over the election tables registered as views.
SELECT id, eleicao, split_part(infoeleitor, ',', 2) AS region,
       CASE WHEN substring(voto, 1, 6) = '000001' THEN 'chapa1'
            WHEN substring(voto, 1, 6) = '000002' THEN 'chapa2'
            WHEN substring(voto, 1, 6) = '000000' THEN 'branco'
            WHEN voto IS NOT NULL THEN 'nulo' END AS choice
FROM votoapurado
