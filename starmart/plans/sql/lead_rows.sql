-- uses: fact_lead_conversion, dim_lead_origin
SELECT f.*, o.origin FROM fact_lead_conversion f LEFT JOIN dim_lead_origin o ON f.origin_key = o.origin_key
