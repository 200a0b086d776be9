"""Small hand-built flight tables for edge-case tests.

All rows here are made up for the tests; they imitate the feed's layout only.
"""

from __future__ import annotations

import datetime as dt

from contrail.schema import CLEANED_SCHEMA, RAW_SCHEMA

_BASE = {
    "Year": 2013, "Quarter": 1, "Month": 3, "DayofMonth": 2, "DayOfWeek": 6,
    "FlightDate": dt.date(2013, 3, 2), "Reporting_Airline": "AA", "Tail_Number": "N100",
    "Flight_Number_Reporting_Airline": 1, "Origin": "AAA", "Dest": "BBB",
    "CRSDepTime": 800, "DepTime": 805, "DepDelay": 5.0, "DepDelayMinutes": 5.0, "DepDel15": 0.0,
    "DepartureDelayGroups": 0, "DepTimeBlk": "0800-0859", "TaxiOut": 10.0, "WheelsOff": 815,
    "WheelsOn": 1000, "TaxiIn": 5.0, "CRSArrTime": 1000, "ArrTime": 1005, "ArrDelay": 5.0,
    "ArrDelayMinutes": 5.0, "ArrDel15": 0.0, "ArrivalDelayGroups": 0, "ArrTimeBlk": "1000-1059",
    "Cancelled": 0.0, "Diverted": 0.0, "CRSElapsedTime": 120.0, "ActualElapsedTime": 120.0,
    "AirTime": 105.0, "Distance": 700.0, "DistanceGroup": 3, "DivAirportLandings": 0,
    "DestCityName": "Bville, BB", "OriginCityName": "Aville, AA", "CancellationCode": None,
    "CarrierDelay": None, "WeatherDelay": None, "NASDelay": None, "SecurityDelay": None,
    "LateAircraftDelay": None, "source_file": "ontime_2013_03.csv",
    "ingested_at": dt.datetime(2013, 4, 5, 12, 0, 0),
}

_CLEANED_EXTRA = {
    "ORIGIN_AIRPORT_FULL_NAME": "Alpha Field", "ORIGIN_STATE": "S1", "ORIGIN_LATITUDE": 30.0,
    "ORIGIN_LONGITUDE": -90.0, "ORIGIN_STATE_FULL_NAME": "State One", "DEST_AIRPORT_FULL_NAME": "Beta Field",
    "DEST_STATE": "S2", "DEST_LATITUDE": 40.0, "DEST_LONGITUDE": -100.0, "DEST_STATE_FULL_NAME": "State Two",
    "WeekofMonth": dt.date(2013, 3, 1),
}


def raw_rows(spark, rows: list[dict]):
    data = [tuple({**_BASE, **r}[f.name] for f in RAW_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def cleaned_rows(spark, rows: list[dict]):
    base = {**_BASE, **_CLEANED_EXTRA}
    data = [tuple({**base, **r}[f.name] for f in CLEANED_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, CLEANED_SCHEMA)


def airports(spark):
    rows = [
        ("AAA", "Alpha Field", "Aville", "S1", "USA", 30.0, -90.0),
        ("BBB", "Beta Field ", "Bville", "S2", "USA", 40.0, -100.0),
        ("PRR", "Port Field", "Pville", "PR", "USA", 18.0, -66.0),
        ("NAA", "Nowhere Field", "NA", "NA", "USA", 50.0, -120.0),
    ]
    return spark.createDataFrame(rows, "IATA string, AIRPORT string, CITY string, STATE string, COUNTRY string, LATITUDE double, LONGITUDE double")


def states(spark):
    rows = [("State One", "One.", "S1"), ("State Two", "Two.", "S2"), ("Port Territory", "Port.", "PR")]
    return spark.createDataFrame(rows, "State string, unk string, Abbreviation string")
