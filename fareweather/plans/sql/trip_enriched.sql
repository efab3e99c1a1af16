SELECT * FROM facts LEFT JOIN archived_profile USING (pickup_hour, pickup_day_of_week)
