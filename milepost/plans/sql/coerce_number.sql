FROM {{conversions: fartsgrense}}
