SELECT line_id, station_id, year, month, day, element, value, mflag, qflag, sflag FROM slots WHERE value IS NOT NULL
