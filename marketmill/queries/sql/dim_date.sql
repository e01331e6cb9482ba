SELECT moment::DATE AS date_day, year(moment)::INTEGER AS year, quarter(moment)::INTEGER AS quarter,
       month(moment)::INTEGER AS month, date_trunc('month', moment)::DATE AS month_start,
       day(moment)::INTEGER AS day_of_month, date_trunc('week', moment)::DATE AS week_start
FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY) AS calendar(moment)
