WITH kept AS (
    SELECT DISTINCT school_id, cell['Order Number'] AS Order_Number, cell['Buyer Email'] AS Buyer_Email,
           cell['Product Name'] AS Product_Name, cell['Quantity'] AS Quantity, cell['Total Amount'] AS Total_Amount
    FROM ${csv_rows|'Orders'}
    WHERE Buyer_Email IS NOT NULL
), numbers AS (
    SELECT *, ${cents|Total_Amount} AS cents, ${units|Quantity} AS units FROM kept
)
SELECT * EXCLUDE (cents, units),
       (sign(cents) * (abs(cents) // units + (2 * (abs(cents) % units) >= units)::INT) * 0.01)::DECIMAL(18, 2) AS Unit_Price
FROM numbers
