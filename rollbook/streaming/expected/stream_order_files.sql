SELECT school_id, text['Order Number'] AS OrderNumber, text['Buyer Email'] AS BuyerEmail,
       text['Product Name'] AS ProductName, text['Total Amount'] AS TotalAmount,
       try_strptime(split_part(file_path, '/', -1), 'Orders_%m-%d-%Y-%H%M%S.csv') AT TIME ZONE 'UTC' AS exported_at,
       file_path
FROM ${csv_rows|'Orders'}
WHERE regexp_matches(file_path, '_\d\d-\d\d-\d{4}-\d{6}\.csv$') AND exported_at IS NOT NULL AND OrderNumber <> ''
QUALIFY row_number() OVER (
    PARTITION BY school_id, OrderNumber ORDER BY exported_at DESC, file_path DESC, record_no DESC
) = 1
