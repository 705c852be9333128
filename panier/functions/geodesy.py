"""Geodesic distance on the WGS-84 ellipsoid as native column expressions.

Vincenty's inverse formula (1975) runs inside Spark's ``aggregate``
higher-order function, so the whole computation stays in the JVM. The state
is a struct of the formula's intermediate terms; the aggregate walks a fixed
schedule of phases, each of which recomputes a few terms from the state left
by the previous phase. Every term is therefore written once and referenced
by name, and the expression stays small however many iterations run. The
iteration converges to well below a millimetre unless the points are nearly
antipodal; coincident points give 0. For points close to opposite each other
the azimuth at one of them is found by bisection instead, as the longitude that a geodesic
reaches at the other's latitude grows with its azimuth (Karney, 2013).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A
ITERATIONS = 25

# Points within this angle (radians) of being antipodal are solved by bisection.
NEARLY_ANTIPODAL = 0.1
BISECTIONS = 60
EQUATOR = 1e-6  # latitude (radians) up to which a point counts as on the equator

_FIELDS = ("su1", "cu1", "su2", "cu2", "L", "lam", "ss", "cs", "sg", "sa", "ca2", "c2m", "cc",
           "usq", "A", "B", "ds", "dist")


def _lit(x: float) -> Column:
    return F.lit(float(x))


def _phases(f: float, a: float, b: float) -> dict[int, dict]:
    one, two = _lit(1), _lit(2)
    return {
        0: {"ss": lambda s: F.sqrt(F.pow(s.cu2 * F.sin(s.lam), 2)
                                   + F.pow(s.cu1 * s.su2 - s.su1 * s.cu2 * F.cos(s.lam), 2)),
            "cs": lambda s: s.su1 * s.su2 + s.cu1 * s.cu2 * F.cos(s.lam)},
        1: {"sg": lambda s: F.atan2(s.ss, s.cs),
            "sa": lambda s: F.when(s.ss == 0, _lit(0)).otherwise(s.cu1 * s.cu2 * F.sin(s.lam) / s.ss)},
        2: {"ca2": lambda s: one - s.sa * s.sa},
        3: {"c2m": lambda s: F.when(s.ca2 == 0, _lit(0)).otherwise(s.cs - two * s.su1 * s.su2 / s.ca2)},
        4: {"cc": lambda s: _lit(f / 16) * s.ca2 * (_lit(4) + _lit(f) * (_lit(4) - _lit(3) * s.ca2))},
        5: {"lam": lambda s: F.when(s.ss == 0, s.lam).otherwise(
            s.L + (one - s.cc) * _lit(f) * s.sa * (s.sg + s.cc * s.ss * (
                s.c2m + s.cc * s.cs * (_lit(-1) + two * s.c2m * s.c2m))))},
        6: {"usq": lambda s: s.ca2 * _lit((a * a - b * b) / (b * b))},
        7: {"A": lambda s: one + s.usq / _lit(16384) * (
                _lit(4096) + s.usq * (_lit(-768) + s.usq * (_lit(320) - _lit(175) * s.usq))),
            "B": lambda s: s.usq / _lit(1024) * (
                _lit(256) + s.usq * (_lit(-128) + s.usq * (_lit(74) - _lit(47) * s.usq)))},
        8: {"ds": lambda s: s.B * s.ss * (s.c2m + s.B / _lit(4) * (
            s.cs * (_lit(-1) + two * s.c2m * s.c2m)
            - s.B / _lit(6) * s.c2m * (_lit(-3) + _lit(4) * s.ss * s.ss) * (_lit(-3) + _lit(4) * s.c2m * s.c2m)))},
        9: {"dist": lambda s: F.when(s.ss == 0, _lit(0)).otherwise(_lit(b) * s.A * (s.sg - s.ds))},
    }


# Iterate the longitude on the auxiliary sphere, recompute the terms at the
# final value, then evaluate the series for the distance.
_SCHEDULE = [0, 1, 2, 3, 4, 5] * ITERATIONS + [0, 1, 2, 3, 6, 7, 8, 9]


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _arc(azimuth: Column, p: Column) -> Column:
    """The geodesic that leaves the first point of ``p`` at ``azimuth``, up to the second one's latitude, as formula terms."""
    north1, sin0 = F.cos(azimuth) * p.cu1, F.sin(azimuth) * p.cu1
    north2 = F.sqrt(F.greatest(north1 * north1 + p.cu2 * p.cu2 - p.cu1 * p.cu1, _lit(0)))
    ends = F.struct(sin0.alias("sa"), F.atan2(p.su1, north1).alias("s1"), F.atan2(p.su2, north2).alias("s2"),
                    (F.atan2(sin0 * p.su2, north2) - F.atan2(sin0 * p.su1, north1)).alias("turn"))
    return _let(ends, lambda e: F.struct(
        e.sa.alias("sa"), (_lit(1) - e.sa * e.sa).alias("ca2"), (e.s2 - e.s1).alias("sg"), F.sin(e.s2 - e.s1).alias("ss"),
        F.cos(e.s2 - e.s1).alias("cs"), F.cos(e.s1 + e.s2).alias("c2m"), (-e.turn).alias("L"), e.turn.alias("lam")))


def _evaluate(arc: Column, phases: dict[int, dict], order: list[int], result: str) -> Column:
    """A term of the formula for an arc, after the given phases."""
    known = ["sa", "ca2", "sg", "ss", "cs", "c2m", "L", "lam"]
    for n in order:
        def extend(s: Column) -> Column:
            return F.struct(*[s[k].alias(k) for k in known if k not in phases[n]],
                            *[term(s).alias(k) for k, term in phases[n].items()])
        arc = _let(arc, extend)
        known = [k for k in known if k not in phases[n]] + list(phases[n])
    return arc[result]


def _antipodal_distance(u1: Column, u2: Column, L: Column, phases: dict[int, dict]) -> Column:
    """Metres between points of reduced latitudes ``u1`` and ``u2``, by bisection of the azimuth.

    The points are swapped and mirrored so that the first is the one further from the
    equator and lies south of it. A longitude then belongs to one azimuth only, save on the
    equator, where the shortest way runs along it until the points are too far apart.
    """
    swap = F.abs(u1) < F.abs(u2)
    far, near = F.when(swap, u2).otherwise(u1), F.when(swap, u1).otherwise(u2)
    south, other = -F.abs(far), F.when(far > 0, -near).otherwise(near)
    wide = F.abs(L) % _lit(2 * math.pi)
    points = F.struct(F.least(F.sin(south), _lit(-1e-300)).alias("su1"), F.cos(south).alias("cu1"), F.sin(other).alias("su2"),
                      F.cos(other).alias("cu2"), F.least(wide, _lit(2 * math.pi) - wide).alias("L"))

    def solve(p: Column) -> Column:
        def halve(state: Column, _: Column) -> Column:
            # The formula adds to the longitude what the ellipsoid takes off; starting from the negative turn gives the negative.
            short = lambda mid: -_evaluate(_arc(mid, p), phases, [4, 5], "lam") < p.L
            return _let((state.lo + state.hi) / 2, lambda mid: _let(short(mid), lambda more: F.struct(
                F.when(more, mid).otherwise(state.lo).alias("lo"), F.when(more, state.hi).otherwise(mid).alias("hi"))))

        start = F.struct(_lit(0).alias("lo"), _lit(math.pi).alias("hi"))
        found = F.aggregate(F.sequence(F.lit(1), F.lit(BISECTIONS)), start, halve)
        return _evaluate(_arc(found["hi"], p), phases, [6, 7, 8, 9], "dist")

    along = (F.abs(far) < EQUATOR) & (points["L"] <= math.pi * (1 - WGS84_F))
    return F.when(along, points["L"] * WGS84_A).otherwise(_let(points, solve))


def vincenty_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two points given in degrees; NULL when any coordinate is NULL."""
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    rad = _lit(math.pi / 180)
    u1 = F.atan(_lit(1 - f) * F.tan(lat1 * rad))
    u2 = F.atan(_lit(1 - f) * F.tan(lat2 * rad))
    L = (lon2 - lon1) * rad
    start = {"su1": F.sin(u1), "cu1": F.cos(u1), "su2": F.sin(u2), "cu2": F.cos(u2), "L": L, "lam": L}
    init = F.struct(*[(start[k] if k in start else _lit(0)).cast("double").alias(k) for k in _FIELDS])
    phases = _phases(f, a, b)

    def step(state: Column, phase: Column) -> Column:
        out = []
        for k in _FIELDS:
            expr = state[k]
            for p, updates in phases.items():
                if k in updates:
                    expr = F.when(phase == p, updates[k](state)).otherwise(expr)
            out.append(expr.alias(k))
        return F.struct(*out)

    final = F.aggregate(F.array(*[F.lit(p) for p in _SCHEDULE]), init, step)
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    opposite = F.sin(u1) * F.sin(u2) + F.cos(u1) * F.cos(u2) * F.cos(L) < -math.cos(NEARLY_ANTIPODAL)
    return F.when(known & opposite, _antipodal_distance(u1, u2, L, phases)).when(known, final["dist"])
