-- Key, severity and raw model inputs.
SELECT ID, Severity, Start_Time, End_Time, Distance_mi, Humidity_pct, Pressure_in, Temperature_F,
       Visibility_mi, Wind_Speed_mph, Precipitation_in, Weather_Condition FROM accidents
