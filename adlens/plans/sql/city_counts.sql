-- Rows per province and city.
SELECT CAST(count(*) AS BIGINT) AS ct, provincename, cityname
FROM adlog GROUP BY provincename, cityname
