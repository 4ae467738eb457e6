SELECT
    LocationID AS zone_id,
    if(list_contains(tokens, Borough), NULL, Borough) AS borough,
    if(list_contains(tokens, Zone), NULL, Zone) AS zone,
    if(list_contains(tokens, service_zone), NULL, service_zone) AS service_zone
FROM (SELECT *, (SELECT tokens FROM missing_tokens) AS tokens FROM zones)
