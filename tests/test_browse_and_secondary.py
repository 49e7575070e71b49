"""Browse positions, pages at any depth, and the join in space and time against brute force."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from wreckon.plans.browse_index import SORT_COLUMNS, browse_page, incident_browse_index, read_browse_index, write_browse_index
from wreckon.plans.secondary import EARTH_RADIUS_MI, secondary_incidents

ROW = (
    "id string, state string, county string, city string, street string, severity int, start_ts timestamp_ntz, "
    "weather_condition string, event_description string, start_lng double, start_lat double"
)
START = datetime(2018, 11, 4)


def made_up(rng: random.Random, n: int) -> list[tuple]:
    names = ["Ash", "ash", " Ash", "Épe", "Zed", "", None, "漢"]
    rows = []
    for i in range(n):
        texts = rng.choices(names, k=5)
        rows.append((f"A-{i}", rng.choice(["CA"] * 9 + ["NV"]), *texts[:3], rng.randint(1, 4), START + timedelta(minutes=rng.randint(0, 600)), *texts[3:], 0.0, 0.0))
    return rows


def test_positions_and_pages(spark, tmp_path):
    rows = made_up(random.Random(3), 700)
    table = spark.createDataFrame(rows, ROW).repartition(6)
    write_browse_index(table, str(tmp_path / "index"))
    index = read_browse_index(spark, str(tmp_path / "index"))
    found = {(r.state, r.sort_column, r.position): r.id for r in index.collect()}
    assert len(found) == 700 * len(SORT_COLUMNS)
    names = [f.split()[0] for f in ROW.split(", ")]

    def in_order(state: str, column: str) -> list[str]:
        k = names.index(column)
        return [r[0] for r in sorted((r for r in rows if r[1] == state), key=lambda r: (
            r[k] is None, r[k].encode() if isinstance(r[k], str) else r[k] if r[k] is not None else 0, r[0]
        ))]

    for state in ("CA", "NV"):
        for column in SORT_COLUMNS:
            want = in_order(state, column)
            assert [found[state, column, p] for p in range(1, len(want) + 1)] == want, (state, column)
    page = browse_page(table, index, "CA", "street", offset=500, limit=20).collect()
    assert [r.id for r in page] == in_order("CA", "street")[500:520]
    assert [r.position for r in page] == list(range(501, 521))
    with pytest.raises(ValueError):
        browse_page(table, index, "CA", "tmc")


def test_no_incidents_to_browse(spark):
    assert incident_browse_index(spark.createDataFrame([], ROW)).count() == 0


def miles(a: tuple, b: tuple) -> float:
    (x1, y1), (x2, y2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * EARTH_RADIUS_MI * math.asin(math.sqrt(h))


@pytest.mark.parametrize("lng, lat", [(-120.0, 37.0), (0.0, 0.0), (180.0, 66.0), (10.0, 89.97)])
def test_secondary_incidents_match_brute_force(spark, lng, lat):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        x = (lng + rng.uniform(-0.15, 0.15) / math.cos(math.radians(min(lat, 89))) + 180) % 360 - 180
        row = (f"A-{rng.randint(0, 300)}", rng.choice(["CA", "NV"]), "Ash", *[None] * 2, 2, START + timedelta(minutes=rng.randint(0, 900)), None, None, x, lat + rng.uniform(-0.02, 0.02))
        if (row[0], row[1]) not in {r[:2] for r in rows}:
            rows.append(row)
    want = {}
    for b in rows:
        earlier = [
            (a[6], a[0], a[1], miles(a[-2:], b[-2:])) for a in rows
            if a[0] != b[0] and timedelta() < b[6] - a[6] <= timedelta(minutes=120) and miles(a[-2:], b[-2:]) <= 2
        ]
        if earlier:
            first = min(earlier)
            want[b[1], b[0]] = (len(earlier), first[1], (b[6] - first[0]).total_seconds() / 60, pytest.approx(first[3], abs=1e-6))
    rows.append(("no-point", "CA", "Ash", None, None, 2, START, None, None, None, None))
    got = {(r.state, r.id): (r.earlier_n, r.first_id, r.minutes, r.miles) for r in secondary_incidents(spark.createDataFrame(rows, ROW)).collect()}
    assert got == want and len(want) > 20
