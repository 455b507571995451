-- The seven measures without unit suffixes.
SELECT ID, Distance_mi AS Distance, Humidity_pct AS Humidity, Pressure_in AS Pressure,
       Temperature_F AS Temperature, Visibility_mi AS Visibility, Wind_Speed_mph AS Wind_Speed,
       Precipitation_in AS Precipitation FROM accidents
