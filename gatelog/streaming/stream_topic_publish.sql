SELECT DISTINCT $filled_columns FROM proxy_log
