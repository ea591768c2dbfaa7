WITH sales AS (
    SELECT school_id, c['OrderNumber'] AS number, c['ProductName'] AS ProductName,
           max(${amount|c['TotalAmount']}) AS amount
    FROM ${export_table|'Orders'}
    GROUP BY ALL
), products AS (
    SELECT school_id, ProductName, count(amount) AS orders, sum(amount)::DECIMAL(18, 2) AS revenue
    FROM sales
    WHERE number <> '' AND ProductName <> ''
    GROUP BY ALL
)
SELECT school_id, (row_number() OVER (PARTITION BY school_id ORDER BY revenue DESC, ProductName))::INT AS place,
       ProductName, orders, revenue
FROM products
WHERE orders >= 2
QUALIFY place <= 3
