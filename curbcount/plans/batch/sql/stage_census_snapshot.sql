SELECT * FROM census_tracts
