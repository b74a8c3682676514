-- Each delivered object as flat columns.
WITH leaves AS {{leaves}} SELECT * FROM {{typed: leaves}}
