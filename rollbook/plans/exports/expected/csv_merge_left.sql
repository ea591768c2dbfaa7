WITH l AS (
    SELECT school_id, coalesce(cell['Order Number'], '-') AS Order_Number,
           coalesce(cell['Student Last Name'], 'Unknown') AS Student_Last_Name,
           coalesce(cell['Student First Name'], '-') AS Student_First_Name,
           coalesce(cell['Product Name'], '-') AS Product_Name, coalesce(cell['Total Amount'], '-') AS Total_Amount
    FROM ${csv_rows|'Orders'}
), r AS (
    SELECT school_id, coalesce(cell['Student_id'], '-') AS Student_id,
           coalesce(cell['Last_name'], 'Unknown') AS Last_name, coalesce(cell['First_name'], '-') AS First_name,
           coalesce(cell['Grade'], '-') AS Grade, coalesce(cell['Contact_email'], '-') AS Contact_email
    FROM ${csv_rows|'students'}
)
SELECT l.*, r.* EXCLUDE (school_id)
FROM l LEFT JOIN r ON l.school_id = r.school_id AND Student_Last_Name = Last_name AND Student_First_Name = First_name
