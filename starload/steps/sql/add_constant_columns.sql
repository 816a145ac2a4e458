SELECT DISTINCT is_intersection, street_name1, street_name2, neighborhood, city, state, zipcode,
    latitude, longitude
FROM {{formed_silver}}
