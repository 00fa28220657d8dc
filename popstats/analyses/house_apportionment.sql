WITH RECURSIVE people AS (
  SELECT STATE AS state, YEAR AS year, sum(POP100)::BIGINT AS population
  FROM (SELECT DISTINCT YEAR, STUSAB, LOGRECNO, STATE, POP100 FROM area_counts WHERE SUMLEV = '040' AND STATE IS NOT NULL AND STATE <> '72')
  GROUP BY ALL HAVING sum(POP100) IS NOT NULL),
asked AS (
  SELECT state, year, row_number() OVER (PARTITION BY year ORDER BY population::DOUBLE / sqrt(n * (n + 1)) DESC, state, n) AS place
  FROM people, range(1, 436) AS t(n)),
held AS (
  SELECT p.state, p.year, population, (1 + count(a.place))::INT AS seats
  FROM people p LEFT JOIN asked a ON a.state = p.state AND a.year = p.year
    AND a.place <= 435 - (SELECT count(*) FROM people q WHERE q.year = p.year)
  GROUP BY ALL)
SELECT state, year, population, seats,
  seats - lag(seats) OVER (PARTITION BY state ORDER BY year) AS seats_change, population / seats AS people_per_seat
FROM held
