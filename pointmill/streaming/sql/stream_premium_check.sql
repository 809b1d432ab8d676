SELECT DISTINCT cert_no, val_month, annual_prem FROM mortgage_points WHERE annual_prem <= 0
