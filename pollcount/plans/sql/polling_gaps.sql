WITH polls AS (
    SELECT id AS election, datainicioeleicao AS opening, datafimeleicao AS closing FROM parametro_eleicao WHERE datafimeleicao >= datainicioeleicao),
times AS (
    SELECT p.election, u.uf, unnest([p.opening, p.closing]) AS moment FROM polls p, uf u
    UNION ALL
    SELECT p.election, u.uf, v.datavoto FROM voto v JOIN uf u ON u.uf = split_part(v.infoeleitor, ',', 2)
    JOIN polls p ON v.datavoto BETWEEN p.opening AND p.closing),
steps AS (SELECT election, uf, lag(moment) OVER (PARTITION BY election, uf ORDER BY moment) AS gap_start, moment AS gap_end FROM times)
SELECT *, date_diff('microsecond', gap_start, gap_end) / 60000000.0::DOUBLE AS minutes FROM steps
WHERE gap_end - gap_start >= INTERVAL 60 MINUTE
