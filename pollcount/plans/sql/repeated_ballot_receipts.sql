-- repeated_ballot_receipts: reference SQL (DuckDB) over the election tables registered as views.
SELECT voto, count(*)::BIGINT AS ballots, count(DISTINCT split_part(infoeleitor, ',', 2))::BIGINT AS regions
FROM votoapurado
WHERE voto IS NOT NULL AND length(voto) > 6
GROUP BY voto HAVING count(*) >= 2
