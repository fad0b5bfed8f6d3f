SELECT date_key AS time_id, full_date AS date, day_num_in_month AS day, month_name AS month, year FROM date_rows
