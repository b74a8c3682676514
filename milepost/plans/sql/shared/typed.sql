-- The flat columns of a relation that has them as text.
SELECT * REPLACE (
    {{to_integer: l.nvdb_id}} AS nvdb_id,
    try_cast({{to_integer: l.fylke}} AS INTEGER) AS fylke,
    try_cast({{to_integer: l.kommune}} AS INTEGER) AS kommune,
    {{to_integer: l.veglenkesekvensid}} AS veglenkesekvensid,
    {{to_time: l.startdato}} AS startdato,
    {{to_time: l.sist_modifisert}} AS sist_modifisert,
    {{to_number: l.fartsgrense}} AS fartsgrense)
FROM $ARG AS l
