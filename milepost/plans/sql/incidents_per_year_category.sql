WITH pairs AS {{pairs}} SELECT * FROM {{cells: pairs}}
