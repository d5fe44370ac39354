SELECT user_id, user_name, user_login FROM current_users
