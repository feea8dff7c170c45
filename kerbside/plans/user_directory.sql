-- Accounts without password hashes.
SELECT user_id, name, email, role, created_at FROM users
