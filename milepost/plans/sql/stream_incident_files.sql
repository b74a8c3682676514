SELECT * FROM {{loaded: 2026}}
