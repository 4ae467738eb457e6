SELECT * FROM edition_zones
