-- uses: dim_lead_origin
SELECT origin FROM dim_lead_origin WHERE origin IS NOT NULL ORDER BY 1
