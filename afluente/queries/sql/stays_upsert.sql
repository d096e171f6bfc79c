SELECT DISTINCT * FROM hospital_stays QUALIFY published_at = max(published_at) OVER (PARTITION BY stay_id)
