"""The eight racing datasets: raw schemas, cleaning renames, keys and layout.

One specification per dataset: everything the load jobs need to know about a
dataset lives here, so the jobs themselves stay generic across datasets and
load modes.
"""

from __future__ import annotations

from dataclasses import dataclass

# Declared read schemas of the raw files. CSV binds these by position, JSON by
# name, so field order matters for the CSV datasets.
CIRCUITS_SCHEMA = (
    "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
)
RACES_SCHEMA = (
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
    "time STRING, url STRING"
)
CONSTRUCTORS_SCHEMA = (
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
)
DRIVERS_SCHEMA = (
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
)
RESULTS_SCHEMA = (
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
    "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
    "fastestLapSpeed FLOAT, statusId STRING"
)
PIT_STOPS_SCHEMA = (
    "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
    "milliseconds INT"
)
LAP_TIMES_SCHEMA = (
    "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
)
QUALIFYING_SCHEMA = (
    "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "position INT, q1 STRING, q2 STRING, q3 STRING"
)

LINEAGE_COLUMNS = ("data_source", "file_date", "ingestion_date")


@dataclass(frozen=True)
class Dataset:
    """How one raw dataset arrives and how its cleaned table is kept.

    ``raw_format`` is one of ``csv_header`` (CSV with a header line),
    ``csv_split`` (headerless CSV split over files matching ``raw_pattern``),
    ``json_lines``, ``json_document`` (one multi-line JSON array) and
    ``json_split`` (multi-line JSON split over files matching ``raw_pattern``).
    ``renames`` maps raw names to cleaned names; raw columns not in it and not
    in ``dropped`` keep their names. ``merge_key`` is the key a keyed load
    merges on, ``required`` the columns whose NULL sends a row to quarantine,
    and ``pair_key`` (results only) the grain at which the lowest ``merge_key[0]``
    survives.
    """

    name: str
    table: str
    raw_schema: str
    raw_format: str
    raw_path: str
    renames: dict[str, str]
    dropped: tuple[str, ...] = ()
    partition_by: str | None = None
    merge_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    pair_key: tuple[str, ...] = ()
    raw_pattern: str | None = None
    is_fact: bool = False
    id_column: str | None = None

    @property
    def raw_columns(self) -> list[str]:
        return [part.strip().split(" ")[0] for part in _split_ddl(self.raw_schema)]

    @property
    def cleaned_columns(self) -> list[str]:
        kept = [c for c in self.raw_columns if c not in self.dropped]
        return [self.renames.get(c, c) for c in kept]


def _split_ddl(ddl: str) -> list[str]:
    """Split a DDL column list on top-level commas (struct fields stay whole)."""
    parts, depth, current = [], 0, []
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
    parts.append("".join(current))
    return [p.strip() for p in parts if p.strip()]


CIRCUITS = Dataset(
    name="circuits",
    table="circuits_cleaned",
    raw_schema=CIRCUITS_SCHEMA,
    raw_format="csv_header",
    raw_path="circuits.csv",
    renames={
        "circuitId": "circuit_id",
        "circuitRef": "circuit_ref",
        "name": "circuit_name",
        "lat": "latitude",
        "lng": "longitude",
        "alt": "altitude",
    },
    dropped=("url",),
    id_column="circuit_id",
)

RACES = Dataset(
    name="races",
    table="races_cleaned",
    raw_schema=RACES_SCHEMA,
    raw_format="csv_header",
    raw_path="races.csv",
    renames={
        "raceId": "race_id",
        "year": "race_year",
        "circuitId": "circuit_id",
        "name": "race_name",
    },
    dropped=("date", "time", "url"),
    partition_by="race_year",
    id_column="race_id",
)

CONSTRUCTORS = Dataset(
    name="constructors",
    table="constructors_cleaned",
    raw_schema=CONSTRUCTORS_SCHEMA,
    raw_format="json_lines",
    raw_path="constructors.json",
    renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
    dropped=("url",),
    id_column="constructor_id",
)

DRIVERS = Dataset(
    name="drivers",
    table="drivers_cleaned",
    raw_schema=DRIVERS_SCHEMA,
    raw_format="json_lines",
    raw_path="drivers.json",
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    dropped=("url",),
    id_column="driver_id",
)

RESULTS = Dataset(
    name="results",
    table="results_cleaned",
    raw_schema=RESULTS_SCHEMA,
    raw_format="json_lines",
    raw_path="results.json",
    renames={
        "resultId": "result_id",
        "raceId": "race_id",
        "driverId": "driver_id",
        "constructorId": "constructor_id",
        "positionText": "position_text",
        "positionOrder": "position_order",
        "fastestLap": "fastest_lap",
        "fastestLapTime": "fastest_lap_time",
        "fastestLapSpeed": "fastest_lap_speed",
    },
    dropped=("statusId",),
    partition_by="race_id",
    merge_key=("result_id", "race_id"),
    required=("result_id", "race_id", "driver_id"),
    pair_key=("race_id", "driver_id"),
    is_fact=True,
)

PIT_STOPS = Dataset(
    name="pit_stops",
    table="pitstops_cleaned",
    raw_schema=PIT_STOPS_SCHEMA,
    raw_format="json_document",
    raw_path="pit_stops.json",
    renames={"raceId": "race_id", "driverId": "driver_id"},
    partition_by="race_id",
    merge_key=("race_id", "driver_id", "stop"),
    required=("race_id", "driver_id", "stop"),
    is_fact=True,
)

LAP_TIMES = Dataset(
    name="lap_times",
    table="lap_times_cleaned",
    raw_schema=LAP_TIMES_SCHEMA,
    raw_format="csv_split",
    raw_path="lap_times",
    raw_pattern="lap_times_split*.csv",
    renames={"raceId": "race_id", "driverId": "driver_id"},
    partition_by="race_id",
    merge_key=("race_id", "driver_id", "lap"),
    required=("race_id", "driver_id", "lap"),
    is_fact=True,
)

QUALIFYING = Dataset(
    name="qualifying",
    table="qualifying_cleaned",
    raw_schema=QUALIFYING_SCHEMA,
    raw_format="json_split",
    raw_path="qualifying",
    raw_pattern="qualifying_split*.json",
    renames={
        "qualifyId": "qualify_id",
        "raceId": "race_id",
        "driverId": "driver_id",
        "constructorId": "constructor_id",
    },
    partition_by="race_id",
    merge_key=("qualify_id", "race_id"),
    required=("qualify_id", "race_id"),
    is_fact=True,
)

DATASETS: dict[str, Dataset] = {
    d.name: d
    for d in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}
DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")
