SELECT year, avg(avg_tmax) AS yearly_avg_temp, sum(total_precip) AS yearly_total_precip
FROM station_months GROUP BY year
