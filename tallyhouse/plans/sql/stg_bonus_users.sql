SELECT DISTINCT * FROM bonus_users WHERE id >= 0
