-- Every incident with every speed-limit row on its link.
SELECT *, {{label}} AS label FROM speed_limits JOIN incidents USING (veglenkesekvensid)
