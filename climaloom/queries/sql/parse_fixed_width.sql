SELECT line_id, station_id, year, month, element,
    v[1] AS day_1, v[2] AS day_2, v[3] AS day_3, v[4] AS day_4, v[5] AS day_5, v[6] AS day_6,
    v[7] AS day_7, v[8] AS day_8, v[9] AS day_9, v[10] AS day_10, v[11] AS day_11, v[12] AS day_12,
    v[13] AS day_13, v[14] AS day_14, v[15] AS day_15, v[16] AS day_16, v[17] AS day_17, v[18] AS day_18,
    v[19] AS day_19, v[20] AS day_20, v[21] AS day_21, v[22] AS day_22, v[23] AS day_23, v[24] AS day_24,
    v[25] AS day_25, v[26] AS day_26, v[27] AS day_27, v[28] AS day_28, v[29] AS day_29, v[30] AS day_30,
    v[31] AS day_31
FROM (SELECT line_id, station_id, year, month, element, list(raw ORDER BY day) AS v FROM slots GROUP BY ALL)
