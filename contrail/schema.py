"""Column layouts of the raw feed, the cleaned fact table and the lookups."""

from __future__ import annotations

from pyspark.sql import types as T

_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_DATE = T.DateType()

# The raw monthly feed, in delivery order: 45 measured columns, then the
# delivery file name and its landing time.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("Year", _I), ("Quarter", _I), ("Month", _I), ("DayofMonth", _I), ("DayOfWeek", _I),
    ("FlightDate", _DATE), ("Reporting_Airline", _S), ("Tail_Number", _S),
    ("Flight_Number_Reporting_Airline", _I), ("Origin", _S), ("Dest", _S),
    ("CRSDepTime", _I), ("DepTime", _I), ("DepDelay", _D), ("DepDelayMinutes", _D),
    ("DepDel15", _D), ("DepartureDelayGroups", _I), ("DepTimeBlk", _S), ("TaxiOut", _D),
    ("WheelsOff", _I), ("WheelsOn", _I), ("TaxiIn", _D), ("CRSArrTime", _I), ("ArrTime", _I),
    ("ArrDelay", _D), ("ArrDelayMinutes", _D), ("ArrDel15", _D), ("ArrivalDelayGroups", _I),
    ("ArrTimeBlk", _S), ("Cancelled", _D), ("Diverted", _D), ("CRSElapsedTime", _D),
    ("ActualElapsedTime", _D), ("AirTime", _D), ("Distance", _D), ("DistanceGroup", _I),
    ("DivAirportLandings", _I), ("DestCityName", _S), ("OriginCityName", _S),
    ("CancellationCode", _S), ("CarrierDelay", _D), ("WeatherDelay", _D), ("NASDelay", _D),
    ("SecurityDelay", _D), ("LateAircraftDelay", _D),
    ("source_file", _S), ("ingested_at", T.TimestampType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_TYPES = dict(RAW_FIELDS)

# The 45 columns a landing CSV file carries, in file order.
CSV_COLUMNS = RAW_COLUMNS[:45]

# The 39 feature columns that cleaning keeps (Year .. OriginCityName).
FEATURE_COLUMNS = RAW_COLUMNS[:39]

# A flight is identified by these four columns; no single column is unique.
FLIGHT_KEY = ["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin"]

# Columns each end of a flight gains from the airport dimension, in order,
# with the dimension column each one is copied from.
ENRICHMENT = [
    ("AIRPORT_FULL_NAME", "AIRPORT", _S),
    ("STATE", "STATE", _S),
    ("LATITUDE", "LATITUDE", _D),
    ("LONGITUDE", "LONGITUDE", _D),
    ("STATE_FULL_NAME", "STATE_FULL_NAME", _S),
]

CLEANED_FIELDS: list[tuple[str, T.DataType]] = (
    [(c, RAW_TYPES[c]) for c in FEATURE_COLUMNS]
    + [(f"ORIGIN_{name}", t) for name, _, t in ENRICHMENT]
    + [(f"DEST_{name}", t) for name, _, t in ENRICHMENT]
    + [("WeekofMonth", _DATE)]
)
CLEANED_COLUMNS = [name for name, _ in CLEANED_FIELDS]

# Place columns the ranking, facet and trend views may group by.
PLACE_COLUMNS = [
    "ORIGIN_STATE_FULL_NAME", "DEST_STATE_FULL_NAME",
    "ORIGIN_AIRPORT_FULL_NAME", "DEST_AIRPORT_FULL_NAME",
]

AIRPORT_FIELDS = [
    ("IATA", _S), ("AIRPORT", _S), ("CITY", _S), ("STATE", _S), ("COUNTRY", _S),
    ("LATITUDE", _D), ("LONGITUDE", _D),
]
STATE_FIELDS = [("State", _S), ("unk", _S), ("Abbreviation", _S)]
AIRLINE_FIELDS = [("IATA", _S), ("Name", _S)]


def struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """A nullable StructType with the given (name, type) pairs in order."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMA = struct_of(RAW_FIELDS)
CLEANED_SCHEMA = struct_of(CLEANED_FIELDS)
