-- The accepted payment records, typed.
-- uses: csv_accepted_records
SELECT
    record_no,
    texts['Physician_First_Name'] AS first_name,
    texts['Physician_Last_Name'] AS last_name,
    texts['Recipient_City'] AS city,
    texts['Recipient_State'] AS state,
    texts['Total_Amount_of_Payment_USDollars']::DECIMAL(18, 2) AS total_payment
FROM csv_accepted_records
WHERE feed = 'payments'
