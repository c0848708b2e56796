SELECT * FROM {{standard_customers}} WHERE COLUMNS(*) IS NOT NULL
