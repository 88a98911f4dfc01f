-- dim_location: first valid row per (city, state, pincode), NULL pincodes equal.
SELECT location_key, city, state, region, pincode FROM dim_location
