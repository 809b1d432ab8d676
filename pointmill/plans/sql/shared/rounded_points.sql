basis AS (SELECT true AS rounding),
{{points}}
