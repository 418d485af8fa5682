SELECT station_id, date, year, month, day, element, temperature, precipitation FROM observations
