"""A small two-drop scenario written as raw files, shared by several tests.

Every value here is made up for the tests: four assets in two groups, sensors
with an unknown owner (equipment 9) and an unmapped sensor (99), exact copies,
a key repeated with another reading, a late line and a line dated ahead.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from rigsight.plans.layout import Lake

DROP_1 = dt.date(2024, 3, 10)
DROP_2 = dt.date(2024, 3, 11)

EQUIPMENT = [(1, "G1", "PUMP-A"), (2, "G1", "PUMP-B"), (3, "G2", "COMP-A"), (4, "G2", "IDLE-A")]
SENSORS = [("1", "10"), ("1", "11"), ("1", "12"), ("2", "20"), ("3", "30"), ("4", "40"), ("9", "90")]

# (drop, timestamp text, sensor, temperature, vibration)
EVENTS = {
    "a": (1, "2024-03-01 08:00:00", 10, "20.5", "1.0"),
    "b": (1, "2024-03-01 08:00:00", 10, "20.5", "1.0"),
    "c": (1, "2024-03-09 09:00:00", 10, "21.0", "1.0"),
    "d": (1, "2024-03-09 09:00:00", 10, "22.0", "1.0"),
    "e": (1, "2024-03-09 10:00:00", 11, "23.0", "-1.0"),
    "f": (1, "2024-03-10 10:00:00", 11, "24.0", "-1.0"),
    "g": (1, "2024-03-10 11:00:00", 12, "25.0", "0.5"),
    "h": (1, "2024-03-10 12:00:00", 20, "26.0", "0.5"),
    "i": (1, "2024-03-10 13:00:00", 30, "27.0", "0.5"),
    "j": (1, "2024-03-10 14:00:00", 90, "28.0", "0.5"),
    "k": (1, "2024-03-10 15:00:00", 99, "29.0", "0.5"),
    "l": (2, "2024-03-11 08:00:00", 20, "30.0", "0.5"),
    "m": (2, "2024-03-08 08:00:00", 30, "31.0", "0.5"),
    "n": (2, "2024-03-12 08:00:00", 30, "32.0", "0.5"),
}


def log_line(ts: str, sensor: int, temperature: str, vibration: str) -> str:
    return f"[{ts}] ERROR sensor[{sensor}]: (temperature {temperature}, vibration {vibration})"


def write_drop(raw_root: str, day: dt.date, lines: list[str], equipment=EQUIPMENT, sensors=SENSORS) -> None:
    """One drop folder; ``equipment`` or ``sensors`` set to None leaves that file out."""
    folder = os.path.join(raw_root, day.isoformat())
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "equipment_failure_sensors.txt"), "w") as f:
        f.write("\n".join(lines) + ("\n" if lines else ""))
    if sensors is not None:
        with open(os.path.join(folder, "equipment_sensors.csv"), "w") as f:
            f.write("sensor_id,equipment_id\n")
            for equipment_id, sensor_id in sensors:
                f.write(f"{sensor_id},{equipment_id}\n")
    if equipment is not None:
        with open(os.path.join(folder, "equipment.json"), "w") as f:
            elements = [{"equipment_id": e, "name": n, "group_name": g} for e, g, n in equipment]
            json.dump(elements, f, indent=2)


def write_scenario(raw_root: str) -> None:
    for drop, day in ((1, DROP_1), (2, DROP_2)):
        lines = [log_line(*v[1:]) for v in EVENTS.values() if v[0] == drop]
        write_drop(raw_root, day, lines)


def scenario_lake(root: str) -> Lake:
    token = uuid.uuid4().hex[:8]
    return Lake(root=root, serving_db=f"serving_{token}", staging_db=f"staging_{token}")
