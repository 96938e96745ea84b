"""A small invented two-drop archive with known standings and scores.

All names and values are made up for the tests. Races 1 and 2 are in 2020,
race 3 in 2021, all on circuit 1. Drivers 1-4 are Ada, Bo, Cy and Di (surname
"Test"); team 10 is Red and team 20 is Blue. Drop 1 holds a did-not-finish, a
finish just outside the top ten, a tie on points and wins, a team change, a
half point, a duplicate (race 2, driver 3) and an unknown driver (99). Drop 2
corrects one row of race 2 and adds race 3.
"""

from __future__ import annotations

import datetime as dt
import os

from paddock.datasets import DATASETS

D1, D2 = "2021-03-21", "2021-03-28"

# (file_date, resultId, raceId, driverId, constructorId, position, points)
RESULTS = [
    (D1, 1, 1, 1, 10, 1, 25.0),
    (D1, 2, 1, 2, 20, 2, 18.0),
    (D1, 3, 1, 3, 20, None, 0.0),
    (D1, 4, 1, 4, 10, 11, 0.0),
    (D1, 5, 2, 2, 20, 1, 25.0),
    (D1, 6, 2, 1, 10, 2, 18.0),
    (D1, 7, 2, 3, 10, 10, 1.5),
    (D1, 8, 2, 3, 10, 12, 0.0),
    (D1, 9, 2, 99, 10, 3, 15.0),
    (D2, 7, 2, 3, 10, 9, 2.0),
    (D2, 10, 3, 1, 10, 1, 25.0),
]


def _result_row(fd, rid, race, drv, team, pos, pts):
    return {
        "resultId": rid, "raceId": race, "driverId": drv, "constructorId": team, "number": drv,
        "grid": drv, "position": pos, "positionText": str(pos) if pos else "R",
        "positionOrder": pos or 20, "points": pts, "laps": 50, "time": "\\N", "milliseconds": None,
        "fastestLap": None, "rank": None, "fastestLapTime": "\\N", "fastestLapSpeed": None,
        "statusId": "1", "file_date": fd,
    }


def _dims(fd):
    circuits = [{"circuitId": 1, "circuitRef": "ring", "name": "Test Ring", "location": "Testville",
                 "country": "Nowhere", "lat": 1.5, "lng": 2.5, "alt": 10, "url": "u", "file_date": fd}]
    races = [
        {"raceId": r, "year": y, "round": n, "circuitId": 1, "name": f"Test Grand Prix {r}",
         "date": d, "time": "14:00:00", "url": "u", "file_date": fd}
        for r, y, n, d in ((1, 2020, 1, dt.date(2020, 7, 5)), (2, 2020, 2, dt.date(2020, 7, 12)),
                           (3, 2021, 1, dt.date(2021, 3, 28)))
    ]
    drivers = [
        {"driverId": i, "driverRef": n.lower(), "number": None, "code": "\\N",
         "name": {"forename": n, "surname": "Test"}, "dob": dt.date(1990, 1, i),
         "nationality": "Testish", "url": "u", "file_date": fd}
        for i, n in ((1, "Ada"), (2, "Bo"), (3, "Cy"), (4, "Di"))
    ]
    constructors = [
        {"constructorId": t, "constructorRef": n.lower(), "name": n, "nationality": "Testish",
         "url": "u", "file_date": fd}
        for t, n in ((10, "Red"), (20, "Blue"))
    ]
    return circuits, races, drivers, constructors


def write_archive(spark, folder: str, drops=(D1, D2), changes: dict | None = None) -> str:
    """Write the golden drops as an archive folder (one Parquet table per dataset).

    ``changes`` maps (drop, dataset, id) to values that its row has instead; None leaves the row out.
    """
    os.makedirs(folder, exist_ok=True)
    tables = {n: [] for n in DATASETS}
    for fd in drops:
        circuits, races, drivers, constructors = _dims(fd)
        tables["circuits"] += circuits
        tables["races"] += races
        tables["drivers"] += drivers
        tables["constructors"] += constructors
        tables["results"] += [_result_row(*r) for r in RESULTS if r[0] == fd]
        tables["lap_times"].append({"raceId": 1, "driverId": 1, "lap": 1, "position": 1,
                                    "time": "1:30.000", "milliseconds": 90000, "file_date": fd})
        tables["pit_stops"].append({"raceId": 1, "driverId": 1, "stop": "1", "lap": 1, "time": "14:10:00",
                                    "duration": "20.000", "milliseconds": 20000, "file_date": fd})
        tables["qualifying"].append({"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 10,
                                     "number": 1, "position": 1, "q1": "1:29.000", "q2": "\\N", "q3": "",
                                     "file_date": fd})
    for (file_date, name, row_id), values in (changes or {}).items():
        key = f"{name[:-1]}Id"
        row = next(r for r in tables[name] if (r["file_date"], r[key]) == (file_date, row_id))
        if values is None:
            tables[name].remove(row)
        else:
            row.update(values)
    for name, rows in tables.items():
        schema = f"{DATASETS[name].raw_schema}, file_date STRING"
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
