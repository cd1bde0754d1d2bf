-- uses: dim_customer
SELECT DISTINCT customer_state FROM dim_customer WHERE customer_state IS NOT NULL ORDER BY 1
