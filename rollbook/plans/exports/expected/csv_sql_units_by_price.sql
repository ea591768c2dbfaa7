WITH sold AS (
    SELECT *, ${cents|TotalAmount} AS cents, ${units|Quantity} AS bought
    FROM (
        SELECT DISTINCT school_id, c['OrderNumber'], c['ProductName'] AS ProductName, c['Quantity'] AS Quantity,
               c['TotalAmount'] AS TotalAmount
        FROM ${export_table|'Orders'}
        WHERE c['BuyerEmail'] <> ''
    )
), tiers AS (
    SELECT *, (cents % bought + bought) % bought AS dearer, (cents - dearer) // bought + extra AS each,
           if(extra = 1, dearer, bought - dearer) AS share
    FROM sold, (VALUES (0), (1)) extras(extra)
)
SELECT school_id, ProductName, (each * 0.01)::DECIMAL(18, 2) AS price, sum(share)::BIGINT AS units
FROM tiers
WHERE share > 0
GROUP BY ALL
