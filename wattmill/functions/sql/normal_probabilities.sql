-- Adds the normal cumulative probability to the relation scored, by the Taylor series around z = 0.
SELECT *,
       CASE WHEN z < -7 THEN 0 WHEN z > 7 THEN 1 ELSE 0.5 + z * exp(-z * z / 2) / sqrt(2 * pi())
           * list_reduce(
               range(401, 1, -2)::DOUBLE[], lambda rest, k: 1 + rest * z * z / k, 1::DOUBLE
           )
       END AS cdf
FROM scored
