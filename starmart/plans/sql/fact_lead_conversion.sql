-- uses: dim_seller, dim_lead_origin, dim_business_segment, dim_lead_type, dim_lead_profile, dim_sales_team
WITH j AS (
  SELECT
    l.mql_id, l.first_contact_date, d.won_date,
    CASE WHEN d.mql_id IS NULL THEN 0 ELSE 1 END AS is_converted,
    d.seller_id AS deal_seller_id,
    COALESCE(NORM(l.origin), 'unknown') AS origin,
    COALESCE(NORM(d.business_segment), 'unknown') AS business_segment,
    COALESCE(NORM(d.lead_type), 'unknown') AS lead_type,
    COALESCE(NORM(d.lead_behaviour_profile), 'unknown') AS lead_behaviour_profile,
    COALESCE(d.sdr_id, 'unknown') AS sdr_id, COALESCE(d.sr_id, 'unknown') AS sr_id,
    d.declared_monthly_revenue, d.declared_product_catalog_size, d.average_stock, d.has_company, d.has_gtin
  FROM marketing_leads l
  LEFT JOIN closed_deals d ON l.mql_id = d.mql_id
),
f AS (
  SELECT
    j.mql_id, s.seller_key, o.origin_key, bs.business_segment_key, lt.lead_type_key,
    lp.lead_profile_key, st.sales_team_key,
    CAST(year(first_contact_date) * 10000 + month(first_contact_date) * 100 + day(first_contact_date) AS INTEGER) AS first_contact_date_key,
    CAST(year(won_date) * 10000 + month(won_date) * 100 + day(won_date) AS INTEGER) AS won_date_key,
    CAST(is_converted AS INTEGER) AS is_converted,
    CAST(date_diff('microsecond', first_contact_date, won_date) AS DOUBLE) / CAST(86400000000 AS DOUBLE) AS conversion_delay_days,
    CAST(declared_monthly_revenue AS DOUBLE) AS declared_monthly_revenue,
    CAST(declared_product_catalog_size AS DOUBLE) AS declared_product_catalog_size,
    average_stock, has_company, has_gtin
  FROM j
  LEFT JOIN dim_seller s ON j.deal_seller_id = s.seller_id
  LEFT JOIN dim_lead_origin o ON j.origin = o.origin
  LEFT JOIN dim_business_segment bs ON j.business_segment = bs.business_segment
  LEFT JOIN dim_lead_type lt ON j.lead_type = lt.lead_type
  LEFT JOIN dim_lead_profile lp ON j.lead_behaviour_profile = lp.lead_behaviour_profile
  LEFT JOIN dim_sales_team st ON j.sdr_id = st.sdr_id AND j.sr_id = st.sr_id
)
SELECT
  CAST(ROW_NUMBER() OVER (ORDER BY
    mql_id NULLS LAST, seller_key NULLS LAST, origin_key NULLS LAST, business_segment_key NULLS LAST,
    lead_type_key NULLS LAST, lead_profile_key NULLS LAST, sales_team_key NULLS LAST,
    first_contact_date_key NULLS LAST, won_date_key NULLS LAST, is_converted NULLS LAST,
    conversion_delay_days NULLS LAST, declared_monthly_revenue NULLS LAST,
    declared_product_catalog_size NULLS LAST, average_stock NULLS LAST, has_company NULLS LAST,
    has_gtin NULLS LAST) AS BIGINT) AS lead_key,
  *
FROM f
