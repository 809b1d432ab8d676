dists AS (SELECT upper(rtrim(partner, ' ')) AS partner, dist FROM distributors),
models AS (
    SELECT * REPLACE (
        upper(rtrim(packcode, ' ')) AS packcode, upper(rtrim(product, ' ')) AS product,
        upper(rtrim(prod_name, ' ')) AS prod_name,
        upper(rtrim(prod_name_repriced, ' ')) AS prod_name_repriced)
    FROM product_models
),
-- In-force components with distributor and model, and then with their channel as well.
modelled AS (
    SELECT i.*, d.dist, m.* EXCLUDE (packcode, product, dist),
        CASE WHEN entry_date < DATE '2018-05-15' THEN prod_name
             WHEN entry_date IS NOT NULL THEN prod_name_repriced END AS filename,
        if(pol_trm_age_ind = 1, pol_term - age, term) AS pol_term_y,
        if(prm_trm_age_ind = 1, prm_term - age, prm_term) AS prem_paybl_y
    FROM inforce i
    LEFT JOIN dists d ON d.partner = i.partner
    LEFT JOIN models m ON m.packcode = i.packcode AND m.product = i.plan AND m.dist = d.dist
),
routed AS (FROM modelled LEFT JOIN channels USING (dist))
