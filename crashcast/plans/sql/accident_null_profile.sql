-- Nulls and NaNs per column, with the row count.
SELECT 'ID' AS column_name, CAST(count(*) FILTER (WHERE ID IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Source' AS column_name, CAST(count(*) FILTER (WHERE Source IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Severity' AS column_name, CAST(count(*) FILTER (WHERE Severity IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Start_Time' AS column_name, CAST(count(*) FILTER (WHERE Start_Time IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'End_Time' AS column_name, CAST(count(*) FILTER (WHERE End_Time IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Start_Lat' AS column_name, CAST(count(*) FILTER (WHERE Start_Lat IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(Start_Lat)) AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Start_Lng' AS column_name, CAST(count(*) FILTER (WHERE Start_Lng IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(Start_Lng)) AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'End_Lat' AS column_name, CAST(count(*) FILTER (WHERE End_Lat IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(End_Lat)) AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'End_Lng' AS column_name, CAST(count(*) FILTER (WHERE End_Lng IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(End_Lng)) AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Distance_mi' AS column_name, CAST(count(*) FILTER (WHERE Distance_mi IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(Distance_mi)) AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Description' AS column_name, CAST(count(*) FILTER (WHERE Description IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Street' AS column_name, CAST(count(*) FILTER (WHERE Street IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'City' AS column_name, CAST(count(*) FILTER (WHERE City IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'County' AS column_name, CAST(count(*) FILTER (WHERE County IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'State' AS column_name, CAST(count(*) FILTER (WHERE State IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Zipcode' AS column_name, CAST(count(*) FILTER (WHERE Zipcode IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Country' AS column_name, CAST(count(*) FILTER (WHERE Country IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Timezone' AS column_name, CAST(count(*) FILTER (WHERE Timezone IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Airport_Code' AS column_name, CAST(count(*) FILTER (WHERE Airport_Code IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Weather_Timestamp' AS column_name, CAST(count(*) FILTER (WHERE Weather_Timestamp IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Temperature_F' AS column_name, CAST(count(*) FILTER (WHERE Temperature_F IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(Temperature_F)) AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Wind_Chill_F' AS column_name, CAST(count(*) FILTER (WHERE Wind_Chill_F IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(Wind_Chill_F)) AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Humidity_pct' AS column_name, CAST(count(*) FILTER (WHERE Humidity_pct IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(Humidity_pct)) AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Pressure_in' AS column_name, CAST(count(*) FILTER (WHERE Pressure_in IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(Pressure_in)) AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Visibility_mi' AS column_name, CAST(count(*) FILTER (WHERE Visibility_mi IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(Visibility_mi)) AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Wind_Direction' AS column_name, CAST(count(*) FILTER (WHERE Wind_Direction IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Wind_Speed_mph' AS column_name, CAST(count(*) FILTER (WHERE Wind_Speed_mph IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(Wind_Speed_mph)) AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Precipitation_in' AS column_name, CAST(count(*) FILTER (WHERE Precipitation_in IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE isnan(Precipitation_in)) AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Weather_Condition' AS column_name, CAST(count(*) FILTER (WHERE Weather_Condition IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Amenity' AS column_name, CAST(count(*) FILTER (WHERE Amenity IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Bump' AS column_name, CAST(count(*) FILTER (WHERE Bump IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Crossing' AS column_name, CAST(count(*) FILTER (WHERE Crossing IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Give_Way' AS column_name, CAST(count(*) FILTER (WHERE Give_Way IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Junction' AS column_name, CAST(count(*) FILTER (WHERE Junction IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'No_Exit' AS column_name, CAST(count(*) FILTER (WHERE No_Exit IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Railway' AS column_name, CAST(count(*) FILTER (WHERE Railway IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Roundabout' AS column_name, CAST(count(*) FILTER (WHERE Roundabout IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Station' AS column_name, CAST(count(*) FILTER (WHERE Station IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Stop' AS column_name, CAST(count(*) FILTER (WHERE Stop IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Traffic_Calming' AS column_name, CAST(count(*) FILTER (WHERE Traffic_Calming IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Traffic_Signal' AS column_name, CAST(count(*) FILTER (WHERE Traffic_Signal IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Turning_Loop' AS column_name, CAST(count(*) FILTER (WHERE Turning_Loop IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Sunrise_Sunset' AS column_name, CAST(count(*) FILTER (WHERE Sunrise_Sunset IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Civil_Twilight' AS column_name, CAST(count(*) FILTER (WHERE Civil_Twilight IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Nautical_Twilight' AS column_name, CAST(count(*) FILTER (WHERE Nautical_Twilight IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL
SELECT 'Astronomical_Twilight' AS column_name, CAST(count(*) FILTER (WHERE Astronomical_Twilight IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(count(*) AS BIGINT) AS rows FROM accidents
