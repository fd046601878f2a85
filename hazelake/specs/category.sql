CASE
    WHEN {column} < 12 THEN 'Good'
    WHEN {column} < 35.5 THEN 'Moderate'
    WHEN {column} < 55.5 THEN 'USG'
    WHEN {column} < 150.5 THEN 'Unhealthy'
    WHEN {column} < 250.5 THEN 'Very Unhealthy'
    WHEN {column} IS NOT NULL THEN 'Hazardous'
END
