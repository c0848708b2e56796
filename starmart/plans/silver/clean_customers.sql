SELECT * FROM {{chosen_customers}} WHERE COLUMNS(*) IS NOT NULL
