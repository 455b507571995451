"""Missing weather readings, taken from the same station at the nearest time.

Readings are reduced to one for each station and second, then the nearest earlier and later ones are carried
along by running windows.  The windows run within slices of time, to which readings from just
outside are copied, so that a busy station's rows are spread over many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashcast.functions.missing import is_present
from crashcast.functions.timestamps import parse_timestamp

READINGS = ("Temperature_F", "Humidity_pct", "Pressure_in", "Visibility_mi", "Wind_Speed_mph", "Precipitation_in", "Weather_Condition")


def _there(df: DataFrame, name: str) -> Column:
    there = is_present(df, name)
    return there & (F.col(name) != "") if isinstance(df.schema[name].dataType, T.StringType) else there


def fill_from_station(df: DataFrame, key: str = "ID", station: str = "Airport_Code", time: str = "Weather_Timestamp",
                      readings=READINGS, max_hours: int = 6) -> DataFrame:
    """``key`` and ``readings`` of every row, with missing ones (null, NaN or empty) filled, and ``filled``, how many were.

    A value comes from the row of the same station that has one and is nearest in time, up to ``max_hours`` away; ties go to the
    earlier time, then to the smallest key.  Rows without a station or a valid time stay as they are.
    """
    reach = max_hours * 3600
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), parse_timestamp(time))
    rows = df.select(F.col(key), *readings, F.col(station).alias("_station"), F.when(F.col(station).isNotNull(), second).alias("_at"))
    missing = lambda name: ~_there(df, name)

    first = [F.min(F.when(_there(df, name), F.struct(F.col(key).alias("key"), F.col(name).alias("value")))).alias(name) for name in readings]
    known = rows.where("_at is not null").groupBy("_station", "_at").agg(*first)
    near = known.select("_station", "_at", *(F.when(F.col(name).isNotNull(), F.struct(F.col("_at").alias("at"), F.col(f"{name}.value").alias("value")))
                                             .alias(name) for name in readings))
    length = 4 * max(reach, 1)
    slice_of = lambda at: F.floor(at / length)
    near = near.withColumn("_slice", F.explode(F.array_distinct(F.array(*(slice_of(F.col("_at") + k * reach) for k in (-1, 0, 1))))))
    before = Window.partitionBy("_station", "_slice").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("_station", "_slice").orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, 0)
    near = near.select("_station", "_slice", "_at", *(F.last(n, ignorenulls=True).over(before).alias(f"{n}_before") for n in readings),
                       *(F.last(n, ignorenulls=True).over(after).alias(f"{n}_after") for n in readings))

    def nearest(name: str) -> Column:
        sides = [F.when(F.abs(F.col(f"{name}_{side}.at") - F.col("_at")) <= reach,
                        F.struct(F.abs(F.col(f"{name}_{side}.at") - F.col("_at")).alias("away"), F.lit(k).alias("later"), F.col(f"{name}_{side}.value").alias("value")))
                 for k, side in enumerate(("before", "after"))]
        return F.array_min(F.array_compact(F.array(*sides)))["value"].alias(f"{name}_near")

    near = near.where(F.col("_slice") == slice_of(F.col("_at"))).select("_station", "_at", *map(nearest, readings))
    joined = rows.join(near, ["_station", "_at"], "left")
    use = {name: missing(name) & F.col(f"{name}_near").isNotNull() for name in readings}
    return joined.select(key, *(F.when(use[n], F.col(f"{n}_near")).otherwise(F.col(n)).alias(n) for n in readings),
                         sum((u.cast("int") for u in use.values()), F.lit(0)).alias("filled"))
