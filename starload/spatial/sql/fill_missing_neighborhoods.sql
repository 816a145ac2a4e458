WITH located AS (
    SELECT DISTINCT latitude, longitude, neighborhood,
        radians(latitude::DOUBLE) AS y, radians(longitude::DOUBLE) AS x
    FROM dim_location
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
), missing AS (
    FROM located WHERE neighborhood = 'Not Available'
), candidates AS (
    SELECT a.latitude, a.longitude, b.neighborhood, 2 * 6371000 * asin(least(1, sqrt(
        sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2
    ))) AS distance_m
    FROM missing a, located b
    WHERE b.neighborhood <> 'Not Available' AND distance_m <= 500
)
SELECT DISTINCT ON (latitude, longitude) latitude, longitude, c.neighborhood, distance_m
FROM missing LEFT JOIN candidates c USING (latitude, longitude)
ORDER BY distance_m, c.neighborhood
