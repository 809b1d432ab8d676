run AS (SELECT (year(end_date_e) * 100 + month(end_date_e))::INT AS val_month FROM valuation_date)
