FROM station_months
