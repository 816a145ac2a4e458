SELECT case_enquiry_id, raw.neighborhood_services_district AS raw_neighborhood_services_district,
    raw.fire_district AS raw_fire_district, raw.city_council_district AS raw_city_council_district,
    neighborhood_services_district, fire_district, city_council_district
FROM {{raw_and_formed}}
