SELECT DISTINCT * FROM txns
