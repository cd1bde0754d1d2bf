SELECT CAST(ROW_NUMBER() OVER (ORDER BY lead_behaviour_profile) AS BIGINT) AS lead_profile_key, lead_behaviour_profile
FROM (SELECT DISTINCT COALESCE(NORM(lead_behaviour_profile), 'unknown') AS lead_behaviour_profile FROM closed_deals)
