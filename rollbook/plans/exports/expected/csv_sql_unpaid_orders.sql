WITH billed AS (
    SELECT school_id, c['OrderNumber'] AS OrderNumber, max(${amount|c['TotalAmount']}) AS total
    FROM ${export_table|'Orders'}
    GROUP BY ALL
), received AS (
    SELECT DISTINCT school_id, c['OrderNumber'] AS OrderNumber, c['PaymentNumber'] AS number, c['Amount'] AS written,
           ${amount|c['Amount']} AS amount
    FROM ${export_table|'Payments'}
)
SELECT school_id, OrderNumber, total, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS paid,
       (total - paid)::DECIMAL(18, 2) AS balance, count(amount) AS payments
FROM billed LEFT JOIN received USING (school_id, OrderNumber)
WHERE OrderNumber <> ''
GROUP BY school_id, OrderNumber, total
HAVING paid < total
