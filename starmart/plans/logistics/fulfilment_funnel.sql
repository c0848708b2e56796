WITH stages AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           unnest(['approval', 'handling', 'transit']) AS stage,
           unnest([order_purchase_timestamp, order_approved_at, shipped_at]) AS began,
           unnest([order_approved_at, shipped_at, order_delivered_customer_date]) AS ended
    FROM (SELECT *, as_timestamp(order_delivered_carrier_date) AS shipped_at
          FROM {{current_orders}} WHERE order_purchase_timestamp IS NOT NULL)
)
SELECT purchase_month, stage, count(began) AS entered_orders,
       count(began) FILTER (ended IS NULL) AS unfinished_orders,
       count(*) FILTER (ended < began) AS reversed_orders, count(taken) AS finished_orders,
       avg(taken) AS avg_hours, quantile_cont(taken, 0.5) AS median_hours,
       quantile_cont(taken, 0.9) AS p90_hours
FROM (SELECT *, if(ended >= began, (epoch_us(ended) - epoch_us(began)) / 3.6e9, NULL) AS taken
      FROM stages)
GROUP BY ALL
