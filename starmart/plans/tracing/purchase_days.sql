SELECT full_date FROM {{dim_date}}
