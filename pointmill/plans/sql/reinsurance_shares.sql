WITH {{this_month}},
to_reinsure AS (SELECT *, cur_whole AS sum_assured FROM inforce WHERE plan <> 'R7SD'),
{{reinsured}}
SELECT polno, plan AS product, cur_whole AS cur_sa, re_ind, rpr_reass_pc FROM reinsured
