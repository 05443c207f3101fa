-- slate_holders: reference SQL (DuckDB) over the election tables registered as views.
SELECT c.id, c.nome, c.diretorio, c.numero, json_extract_string(c.participantes, '$[0].nome') AS titular_nome,
       json_extract_string(c.participantes, '$[0].cargo') AS titular_cargo,
       json_extract_string(c.participantes, '$[1].nome') AS suplente_nome,
       json_extract_string(c.participantes, '$[1].cargo') AS suplente_cargo,
       json_array_length(c.participantes)::INTEGER AS members
FROM chapa c
