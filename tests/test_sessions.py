"""Sessionisation against a brute-force pass over sorted events."""

from datetime import datetime, timedelta

from connscope.operators.sessions import sessions


def brute_sessions(events, gap_minutes):
    gap = timedelta(minutes=gap_minutes)
    out = []
    by_key = {}
    for key, ts in events:
        by_key.setdefault(key, []).append(ts)
    for key, times in by_key.items():
        times.sort()
        start = end = times[0]
        n = 1
        for t in times[1:]:
            if t - end <= gap:
                end, n = t, n + 1
            else:
                out.append((key, start, end, n))
                start = end = t
                n = 1
        out.append((key, start, end, n))
    return sorted(out)


def test_sessions_match_brute_force_across_slot_and_day_edges(spark):
    def m(minutes):
        return datetime(2024, 3, 9, 23, 0) + timedelta(minutes=minutes)

    events = [
        # exactly one gap apart, crossing a 30-minute slot edge: one session
        ("a", m(20)), ("a", m(50)),
        # a chain of events 29 minutes apart across midnight: one session
        ("b", m(0)), ("b", m(29)), ("b", m(58)), ("b", m(87)), ("b", m(116)),
        # one minute over the gap: two sessions
        ("c", m(0)), ("c", m(31)),
        # repeated timestamps count twice
        ("d", m(5)), ("d", m(5)), ("d", m(200)),
        # a single event
        ("e", m(-600)),
    ]
    df = spark.createDataFrame(events, "k string, ts timestamp")
    got = sorted(
        (r["k"], r["session_start"], r["session_end"], r["handshakes"])
        for r in sessions(df, ["k"], "ts", 30).collect()
    )
    assert got == brute_sessions(events, 30)
    assert [g for g in got if g[0] == "b"] == [("b", m(0), m(116), 5)]
