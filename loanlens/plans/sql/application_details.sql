-- Each application joined to its customer's name, email and phone.
SELECT a.application_id, a.customer_id, c.first_name, c.last_name, c.email, c.phone_number,
       a.application_date, a.product_type, a.sub_product, a.loan_amount, a.description,
       a.application_status, a.approval_date, a.disbursement_date, a.application_channel, a.marketing_cost
FROM loan_applications a JOIN customers c ON c.customer_id = a.customer_id
