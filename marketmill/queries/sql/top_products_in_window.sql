SELECT * FROM top_products_monthly WHERE month_start BETWEEN DATE '2017-01-01' AND DATE '2018-08-01'
