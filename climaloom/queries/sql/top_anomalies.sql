SELECT station_id[:2] AS country_code, decade, if(anomaly > 0, 'heat', 'cold') AS kind,
    (row_number() OVER (
        PARTITION BY country_code, decade, kind ORDER BY abs(round(anomaly, 9)) DESC, date, station_id, element
    ))::INT AS rank,
    station_id, date, element, temperature, anomaly
FROM scored_daily WHERE round(anomaly, 9) <> 0 QUALIFY rank <= 10
