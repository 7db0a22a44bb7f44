SELECT DISTINCT observation_date FROM observations WHERE observation_date IS NOT NULL
