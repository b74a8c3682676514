FROM {{conversions: startdato}} UNION ALL FROM {{conversions: sist_modifisert}}
