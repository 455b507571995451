-- Rows with a value in every column (NaN counts as missing).
SELECT * FROM accidents WHERE ID IS NOT NULL AND Source IS NOT NULL AND Severity IS NOT NULL AND Start_Time IS NOT NULL AND End_Time IS NOT NULL AND Start_Lat IS NOT NULL AND NOT isnan(Start_Lat) AND Start_Lng IS NOT NULL AND NOT isnan(Start_Lng) AND End_Lat IS NOT NULL AND NOT isnan(End_Lat) AND End_Lng IS NOT NULL AND NOT isnan(End_Lng) AND Distance_mi IS NOT NULL AND NOT isnan(Distance_mi) AND Description IS NOT NULL AND Street IS NOT NULL AND City IS NOT NULL AND County IS NOT NULL AND State IS NOT NULL AND Zipcode IS NOT NULL AND Country IS NOT NULL AND Timezone IS NOT NULL AND Airport_Code IS NOT NULL AND Weather_Timestamp IS NOT NULL AND Temperature_F IS NOT NULL AND NOT isnan(Temperature_F) AND Wind_Chill_F IS NOT NULL AND NOT isnan(Wind_Chill_F) AND Humidity_pct IS NOT NULL AND NOT isnan(Humidity_pct) AND Pressure_in IS NOT NULL AND NOT isnan(Pressure_in) AND Visibility_mi IS NOT NULL AND NOT isnan(Visibility_mi) AND Wind_Direction IS NOT NULL AND Wind_Speed_mph IS NOT NULL AND NOT isnan(Wind_Speed_mph) AND Precipitation_in IS NOT NULL AND NOT isnan(Precipitation_in) AND Weather_Condition IS NOT NULL AND Amenity IS NOT NULL AND Bump IS NOT NULL AND Crossing IS NOT NULL AND Give_Way IS NOT NULL AND Junction IS NOT NULL AND No_Exit IS NOT NULL AND Railway IS NOT NULL AND Roundabout IS NOT NULL AND Station IS NOT NULL AND Stop IS NOT NULL AND Traffic_Calming IS NOT NULL AND Traffic_Signal IS NOT NULL AND Turning_Loop IS NOT NULL AND Sunrise_Sunset IS NOT NULL AND Civil_Twilight IS NOT NULL AND Nautical_Twilight IS NOT NULL AND Astronomical_Twilight IS NOT NULL
