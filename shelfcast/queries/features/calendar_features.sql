SELECT d, date, wday, month, year,
       (dense_rank() OVER (ORDER BY event_name_1 NULLS LAST) - 1)::INT AS event_name_1_code,
       (dense_rank() OVER (ORDER BY event_type_1 NULLS LAST) - 1)::INT AS event_type_1_code,
       (dense_rank() OVER (ORDER BY event_name_2 NULLS LAST) - 1)::INT AS event_name_2_code,
       (dense_rank() OVER (ORDER BY event_type_2 NULLS LAST) - 1)::INT AS event_type_2_code,
       snap_ca, snap_tx, snap_wi,
       day(date)::INT AS tm_d,
       week(date)::INT AS tm_w,
       month(date)::INT AS tm_m,
       (year(date) - min(year(date)) OVER ())::INT AS tm_y,
       ((day(date) + 6) // 7)::INT AS tm_wm,
       (isodow(date) - 1)::INT AS tm_dw,
       (isodow(date) >= 6)::INT AS tm_w_end
FROM calendar_days
