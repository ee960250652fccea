-- Applications whose status is exactly 'Approved'.
SELECT * FROM loan_applications WHERE application_status = 'Approved'
