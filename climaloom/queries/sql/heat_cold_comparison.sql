SELECT * EXCLUDE (ratio) FROM heat_cold
