"""Synthetic inputs small enough to verify by hand, shared by the operator and job tests."""

from tests.builders import make_flight, make_track

# Three connections, by record ID and total delay: (1, 2) 15 min, (1, 4) 30 min, (10, 11) 4 min.
TWO_LEG_FLIGHTS = [
    make_flight("ORD", "ATL", 800, 1000, 10.0, "2007-06-01"),
    make_flight("ATL", "JFK", 1100, 1300, 5.0, "2007-06-01"),
    make_flight("ATL", "JFK", 1000, 1200, 7.0, "2007-06-01"),
    make_flight("ATL", "JFK", 1500, 1700, 20.0, "2007-06-01"),
    make_flight("ORD", "JFK", 600, 900, 99.0, "2007-06-01"),
    make_flight("ATL", "JFK", 1400, None, None, "2007-06-01", cancelled=1.0),
    make_flight("ATL", "JFK", 1600, None, None, "2007-06-01", diverted=1.0),
    make_flight("ATL", "JFK", 1100, 1300, 50.0, "2007-06-02"),
    make_flight("DEN", "JFK", 1100, 1300, 60.0, "2007-06-01"),
    make_flight("ORD", "DEN", 2300, 30, 0.0, "2008-05-31"),
    make_flight("DEN", "JFK", 600, 1130, 4.0, "2008-05-31"),
    make_flight("ORD", "ATL", 800, 1000, 70.0, "2007-05-31"),
    make_flight("ATL", "JFK", 1100, 1300, 70.0, "2007-05-31"),
    make_flight("ORD", "ATL", 800, 1000, 80.0, "2008-06-01"),
    make_flight("ATL", "JFK", 1100, 1300, 80.0, "2008-06-01"),
]

# QZ's average January delay is 11 if the null delay is excluded and 7 if it is counted.
# XV has no flights before March.
MONTHLY_FLIGHTS = [
    make_flight(delay=10.0, day="2008-01-01"),
    make_flight(delay=11.0, day="2008-01-02", diverted=1.0),
    make_flight(delay=None, day="2008-01-03"),
    make_flight(delay=99.0, day="2008-01-04", cancelled=1.0),
    make_flight(delay=99.0, day="2007-01-05"),
    make_flight(delay=4.0, day="2008-02-01"),
    make_flight(delay=30.0, day="2008-03-01", carrier="XV"),
    make_flight(delay=30.0, day="2008-03-02", carrier="XV"),
    make_flight(delay=30.0, day="2008-03-03", carrier="XV"),
]

# For releases from 2000 onward, Pop has 18 plays and Rock has 6; for 2000-2010, Pop has 11.
# S1 joins to two tracks, so its plays count twice.
TRACKS = [
    make_track("T1", "S1", "A1", "2000"),
    make_track("T2", "S2", "A2", "2010"),
    make_track("T3", "S3", "A1", "1999"),
    make_track("T4", "S4", "A2", "2011"),
    make_track("T5", "S1", "A1", "2004"),
    make_track("T6", "S5", "A1", None),
    make_track("T7", "S6", "A3", "2005"),
]
ARTIST_TAGS = [("A1", "Pop"), ("A1", "Rock"), ("A2", "Pop")]
PLAYS = [
    ("U1", "S1", 1),
    ("U1", "S2", 5),
    ("U2", "S1", 2),
    ("U2", "S3", 100),
    ("U2", "S4", 7),
    ("U3", "S5", 50),
    ("U3", "S6", 9),
    ("U3", "S9", 4),
]
