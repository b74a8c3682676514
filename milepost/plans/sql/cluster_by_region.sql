SELECT * FROM speed_limits WHERE fylke = 61
