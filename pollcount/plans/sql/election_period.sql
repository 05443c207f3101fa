-- election_period: reference SQL (DuckDB) over the election tables registered as views.
SELECT id, strftime(datainicioeleicao, '%d/%m/%Y %H:%M:%S') AS inicio,
       strftime(datafimeleicao, '%d/%m/%Y %H:%M:%S') AS fim
FROM parametro_eleicao
