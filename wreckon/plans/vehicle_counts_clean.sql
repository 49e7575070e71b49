SELECT state, county, autos, trucks, trlrs, misc, total FROM vehicles_clean
