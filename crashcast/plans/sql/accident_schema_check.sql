-- Expected against actual column types of the accident table.
WITH expected(column_name, expected_type) AS (VALUES
  ('ID', 'string'),
  ('Source', 'string'),
  ('Severity', 'int'),
  ('Start_Time', 'string'),
  ('End_Time', 'string'),
  ('Start_Lat', 'double'),
  ('Start_Lng', 'double'),
  ('End_Lat', 'double'),
  ('End_Lng', 'double'),
  ('Distance_mi', 'double'),
  ('Description', 'string'),
  ('Street', 'string'),
  ('City', 'string'),
  ('County', 'string'),
  ('State', 'string'),
  ('Zipcode', 'string'),
  ('Country', 'string'),
  ('Timezone', 'string'),
  ('Airport_Code', 'string'),
  ('Weather_Timestamp', 'string'),
  ('Temperature_F', 'double'),
  ('Wind_Chill_F', 'double'),
  ('Humidity_pct', 'double'),
  ('Pressure_in', 'double'),
  ('Visibility_mi', 'double'),
  ('Wind_Direction', 'string'),
  ('Wind_Speed_mph', 'double'),
  ('Precipitation_in', 'double'),
  ('Weather_Condition', 'string'),
  ('Amenity', 'boolean'),
  ('Bump', 'boolean'),
  ('Crossing', 'boolean'),
  ('Give_Way', 'boolean'),
  ('Junction', 'boolean'),
  ('No_Exit', 'boolean'),
  ('Railway', 'boolean'),
  ('Roundabout', 'boolean'),
  ('Station', 'boolean'),
  ('Stop', 'boolean'),
  ('Traffic_Calming', 'boolean'),
  ('Traffic_Signal', 'boolean'),
  ('Turning_Loop', 'boolean'),
  ('Sunrise_Sunset', 'string'),
  ('Civil_Twilight', 'string'),
  ('Nautical_Twilight', 'string'),
  ('Astronomical_Twilight', 'string')),
actual AS (SELECT column_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
             WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'bigint'
             ELSE lower(data_type) END AS actual_type
           FROM information_schema.columns WHERE table_name = 'accidents')
SELECT coalesce(e.column_name, a.column_name) AS column_name, e.expected_type, a.actual_type,
       coalesce(e.expected_type = a.actual_type, false) AS ok
FROM expected e FULL OUTER JOIN actual a ON e.column_name = a.column_name
