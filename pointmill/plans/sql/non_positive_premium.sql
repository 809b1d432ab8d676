FROM mortgage_points WHERE val_month = 201812 AND annual_prem <= 0
