SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY km, neighbour_id))::INT AS rank,
    neighbour_id, distance_km
FROM distances WHERE km <= 300 QUALIFY rank <= 5
