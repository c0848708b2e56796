SELECT * EXCLUDE (landed_at) FROM {{clean_payments}} WHERE payment_installments > 1
