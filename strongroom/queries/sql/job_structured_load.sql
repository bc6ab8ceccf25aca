SELECT * FROM logged_failures
