SELECT * FROM this_week
