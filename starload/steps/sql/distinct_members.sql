SELECT DISTINCT street_name1, street_name2, neighborhood, zipcode, latitude, longitude
FROM {{formed_silver}}
