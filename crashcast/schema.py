"""Column layouts of the accident tables and the CSV export format."""

from pyspark.sql import types as T

# The 46 columns of an accident record, in table order, with their Spark types.
ACCIDENT_COLUMNS = [
    ("ID", T.StringType()),
    ("Source", T.StringType()),
    ("Severity", T.IntegerType()),
    ("Start_Time", T.StringType()),
    ("End_Time", T.StringType()),
    ("Start_Lat", T.DoubleType()),
    ("Start_Lng", T.DoubleType()),
    ("End_Lat", T.DoubleType()),
    ("End_Lng", T.DoubleType()),
    ("Distance_mi", T.DoubleType()),
    ("Description", T.StringType()),
    ("Street", T.StringType()),
    ("City", T.StringType()),
    ("County", T.StringType()),
    ("State", T.StringType()),
    ("Zipcode", T.StringType()),
    ("Country", T.StringType()),
    ("Timezone", T.StringType()),
    ("Airport_Code", T.StringType()),
    ("Weather_Timestamp", T.StringType()),
    ("Temperature_F", T.DoubleType()),
    ("Wind_Chill_F", T.DoubleType()),
    ("Humidity_pct", T.DoubleType()),
    ("Pressure_in", T.DoubleType()),
    ("Visibility_mi", T.DoubleType()),
    ("Wind_Direction", T.StringType()),
    ("Wind_Speed_mph", T.DoubleType()),
    ("Precipitation_in", T.DoubleType()),
    ("Weather_Condition", T.StringType()),
    ("Amenity", T.BooleanType()),
    ("Bump", T.BooleanType()),
    ("Crossing", T.BooleanType()),
    ("Give_Way", T.BooleanType()),
    ("Junction", T.BooleanType()),
    ("No_Exit", T.BooleanType()),
    ("Railway", T.BooleanType()),
    ("Roundabout", T.BooleanType()),
    ("Station", T.BooleanType()),
    ("Stop", T.BooleanType()),
    ("Traffic_Calming", T.BooleanType()),
    ("Traffic_Signal", T.BooleanType()),
    ("Turning_Loop", T.BooleanType()),
    ("Sunrise_Sunset", T.StringType()),
    ("Civil_Twilight", T.StringType()),
    ("Nautical_Twilight", T.StringType()),
    ("Astronomical_Twilight", T.StringType()),
]

ACCIDENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ACCIDENT_COLUMNS])
ACCIDENT_COLUMN_NAMES = [n for n, _ in ACCIDENT_COLUMNS]

# The seven weather and road measures the model reads, with their unit-free names.
MEASURE_RENAMES = {
    "Distance_mi": "Distance",
    "Humidity_pct": "Humidity",
    "Pressure_in": "Pressure",
    "Temperature_F": "Temperature",
    "Visibility_mi": "Visibility",
    "Wind_Speed_mph": "Wind_Speed",
    "Precipitation_in": "Precipitation",
}

# Columns that the published accident CSV spells with their unit in parentheses.
PUBLISHED_NAMES = {
    "Distance_mi": "Distance(mi)",
    "Temperature_F": "Temperature(F)",
    "Wind_Chill_F": "Wind_Chill(F)",
    "Humidity_pct": "Humidity(%)",
    "Pressure_in": "Pressure(in)",
    "Visibility_mi": "Visibility(mi)",
    "Wind_Speed_mph": "Wind_Speed(mph)",
    "Precipitation_in": "Precipitation(in)",
}

# Raw model inputs in the order the modelling table keeps them.
MODEL_INPUT_COLUMNS = [
    "ID", "Severity", "Start_Time", "End_Time", "Distance_mi", "Humidity_pct",
    "Pressure_in", "Temperature_F", "Visibility_mi", "Wind_Speed_mph",
    "Precipitation_in", "Weather_Condition",
]

# Feature vector slot order: seven measures, the weather block, then duration.
FEATURE_MEASURES = [
    "Humidity", "Distance", "Pressure", "Temperature", "Visibility", "Wind_Speed", "Precipitation",
]
RAW_FEATURE_MEASURES = [
    "Humidity_pct", "Distance_mi", "Pressure_in", "Temperature_F", "Visibility_mi",
    "Wind_Speed_mph", "Precipitation_in",
]

# Columns of one CSV export file, in header order, with their declared types.
EXPORT_COLUMNS = [
    ("ID", T.StringType()),
    ("Severity", T.IntegerType()),
    ("Start_Time", T.StringType()),
    ("End_Time", T.StringType()),
    ("Distance_mi", T.DoubleType()),
    ("Temperature_F", T.DoubleType()),
    ("Humidity_pct", T.DoubleType()),
    ("Pressure_in", T.DoubleType()),
    ("Visibility_mi", T.DoubleType()),
    ("Wind_Speed_mph", T.DoubleType()),
    ("Precipitation_in", T.DoubleType()),
    ("Weather_Condition", T.StringType()),
    ("City", T.StringType()),
    ("Description", T.StringType()),
]
EXPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXPORT_COLUMNS])
EXPORT_HEADER = ",".join(n for n, _ in EXPORT_COLUMNS)
