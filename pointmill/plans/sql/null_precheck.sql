WITH {{this_month}},
{{lookups}},
{{precheck}}
FROM failed
