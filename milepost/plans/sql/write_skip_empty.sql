SELECT * FROM speed_limits
