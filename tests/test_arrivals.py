"""Silent stations and export folders, batch by batch."""

import datetime as dt

from sitewatch.sources.tables import Tables
from sitewatch.streaming.silence import SilentStations, silent_station_alerts

HOUR = dt.timedelta(hours=1)


def clock(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-01-06 {text}")


def test_silence_is_raised_while_it_lasts_and_closed_on_return(spark, tmp_path):
    silent = SilentStations(spark, str(tmp_path))

    def arrive(batch_id, *rows):
        batch = spark.createDataFrame([(s, clock(t)) for s, t in rows], "station_id string, received_at timestamp")
        silent.update(batch, batch_id)
        return sorted((s, f"{a:%H:%M}", b and f"{b:%H:%M}") for s, a, _, b in silent.alerts.read().collect())

    assert arrive(0, ("a", "10:00"), ("a", "10:59"), ("b", "11:30")) == []
    # Another station's reading shows that "a" has been silent for an hour.
    assert arrive(1, ("b", "11:59")) == [("a", "10:59", None)]
    assert arrive(1, ("b", "11:59")) == [("a", "10:59", None)]
    assert arrive(2, ("a", "13:30"), ("b", "12:58:59")) == [("a", "10:59", "13:30")]
    # A reading that comes out of order changes nothing.
    assert arrive(3, ("a", "11:10"), ("b", "13:58:58")) == [("a", "10:59", "13:30")]
    assert arrive(4, ("b", "14:58:58")) == [("a", "10:59", "13:30"), ("a", "13:30", None), ("b", "13:58", "14:58")]


def test_silences_equal_a_plain_loop(spark, sf0001):
    arrivals = {}
    for r in Tables(spark, sf0001).readings.select("station_id", "received_at").distinct().sort("received_at").collect():
        arrivals.setdefault(r.station_id, []).append(r.received_at)
    newest = max(times[-1] for times in arrivals.values())
    want = set()
    for station, times in arrivals.items():
        for since, back in zip(times, [*times[1:], None]):
            if since + HOUR <= (back or newest):
                want.add((station, since, since + HOUR, back))
    got = [tuple(r) for r in silent_station_alerts(spark, sf0001, slices=4).collect()]
    assert len(got) == len(want) and set(got) == want
