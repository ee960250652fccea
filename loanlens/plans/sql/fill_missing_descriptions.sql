-- The standard one-sentence description for applications without one.
SELECT application_id,
       'Application for ' || sub_product || ' ' || product_type || ' of $' || format('{:,.2f}', loan_amount) || '.' AS description
FROM loan_applications
WHERE description IS NULL OR regexp_full_match(description, '\s*')
