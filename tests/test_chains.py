"""Jobs over stored files, single aircraft and the ordered feed, against plain Python."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile
from collections import defaultdict
from tarmac.plans import aircraft, events, flights, reports

from compare import normalise

HOUR = dt.timedelta(hours=1)


def rows(df, columns=None):
    return normalise([tuple(r) for r in df.select(*(columns or df.columns)).collect()])


def scratch():
    return tempfile.mkdtemp(prefix="tarmac-chain-")


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def slipped(dep, crs):
    return dep is not None and crs is not None and 12 * HOUR < crs - dep < 24 * HOUR


def test_aircraft_reports_follow_each_aircraft_in_order(spark, small):
    tails = {(r["archive"], r["line_no"]): r["tail_number"].strip(" ").upper() for r in
             spark.read.parquet(f"{small}/tail_numbers.parquet").collect() if r["tail_number"]}
    flown = defaultdict(list)
    for r in events.distinct_flights(spark, small).collect():
        tail = tails.get((r["archive"], r["line_no"]), "")
        if tail in ("", "UNKNOWN") or r["DEP_TIME"] is None or number(r["CANCELLED"]) == 1:
            continue
        day = 24 * HOUR if slipped(r["DEP_TIME"], r["CRS_DEP_TIME"]) else 0 * HOUR
        flown[tail].append((r["DEP_TIME"] + day, r["archive"], r["line_no"],
                            r["ARR_TIME"] and r["ARR_TIME"] + day, r))
    delays, days = [], defaultdict(lambda: [[], 0])
    for tail, legs in flown.items():
        legs.sort(key=lambda x: x[:3])
        chain = 0
        for i, (dep, archive, line, _, b) in enumerate(legs):
            today = days[tail, b["FL_DATE"]]
            today[0].append(f"{b['ORIGIN'] or ''}-{b['DEST'] or ''}")
            if i == 0:
                continue
            came, a = legs[i - 1][3:]
            same = a["DEST"] is not None and a["DEST"] == b["ORIGIN"]
            today[1] += not same
            late, left = number(a["ARR_DELAY"]), number(b["DEP_DELAY"])
            ground = None if came is None else int((dep - came).total_seconds() // 60)
            carried = min(late, left) if same and (late or 0) > 0 and (left or 0) > 0 \
                and ground is not None and 0 <= ground <= 180 else 0.0
            chain = chain + 1 if carried > 0 else 0
            delays.append((tail, archive, line, late, left, ground, carried, chain))
    assert rows(aircraft.delay_propagation_by_tail(spark, small)) == normalise(delays)
    assert rows(aircraft.aircraft_daily_rotation(spark, small)) == normalise(
        [(tail, day, len(route), route, breaks) for (tail, day), (route, breaks) in days.items()])


def test_local_days_count_every_movement_once(spark, small):
    from zoneinfo import ZoneInfo
    want = defaultdict(lambda: [0, 0])
    for r in flights.corrected_flights_wall_clock(spark, small).collect():
        day = 24 * HOUR if slipped(r["DEP_TIME"], r["CRS_DEP_TIME"]) else 0 * HOUR
        for i, (ts, code, zone) in enumerate([("DEP_TIME", "ORIGIN", "DEP_AIRPORT_TZ"),
                                              ("ARR_TIME", "DEST", "ARR_AIRPORT_TZ")]):
            if r[ts] is not None:
                moment = dt.datetime.fromtimestamp((r[ts] + day).timestamp(), ZoneInfo(r[zone]))
                want[r[code], moment.date()][i] += 1
    assert rows(reports.airport_local_day_traffic(spark, small)) == normalise(
        [(*k, *v) for k, v in want.items()])
