SELECT user_id, name FROM viewers
