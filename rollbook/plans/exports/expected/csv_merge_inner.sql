SELECT l.school_id, rank() OVER (PARTITION BY l.school_id ORDER BY l.cell['Order Number'] NULLS LAST) AS sort_rank,
       l.cell['Order Number'] AS Order_Number, l.cell['Order Date'] AS Order_Date,
       l.cell['Buyer Email'] AS Buyer_Email, l.cell['Student First Name'] AS Student_First_Name,
       l.cell['Student Last Name'] AS Student_Last_Name, l.cell['Product Name'] AS Product_Name,
       l.cell['Quantity'] AS Quantity, l.cell['Total Amount'] AS Total_Amount, l.cell['Note'] AS Note_x,
       r.cell['Payment Number'] AS Payment_Number, r.cell['Paid On'] AS Paid_On, r.cell['Amount'] AS Amount,
       r.cell['Method'] AS Method, r.cell['Note'] AS Note_y
FROM ${csv_rows|'Orders'} l
JOIN ${csv_rows|'Payments'} r
    ON l.school_id = r.school_id AND l.cell['Order Number'] IS NOT DISTINCT FROM r.cell['Order Number']
