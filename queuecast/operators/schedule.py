"""Assigning rostered staff to the places that the staffing plan recommends.

Each weekday and hour is a matching problem of its own: staff members on one
side, planned cells with their places on the other.  Staff who may work in
exactly the same cells are interchangeable, so the problem is solved for such
groups and their sizes; what meets in one task is the number of different
groups, not of people.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.operators.common import complete_columns, is_done, not_null
from queuecast.operators.roster import covered_hours
from queuecast.schema import CELL

# The matching runs in Python workers, which then need pandas and PySpark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fill_places(sizes: Sequence[int], choices: Sequence[Sequence[int]], places: Sequence[int]) -> dict[tuple[int, int], int]:
    """How many of each group to send to each cell so that the most places are filled.

    ``sizes`` are the people per group, ``choices`` the cells open to each
    group and ``places`` the places per cell.  Starting from an empty schedule,
    the shortest chain of moves that fills one more place is made again and
    again; when none is left, no schedule fills more.
    """
    sent: dict[tuple[int, int], int] = {}
    free, open_places = list(sizes), list(places)
    while True:
        came_from = {("group", g): None for g, n in enumerate(free) if n}
        queue, end = deque(came_from), None
        while queue and end is None:
            kind, at = here = queue.popleft()
            if kind == "group":
                steps = [("cell", c) for c in choices[at]]
            else:
                steps = [("group", g) for (g, c), n in sent.items() if c == at and n]
            for step in steps:
                if step not in came_from:
                    came_from[step] = here
                    queue.append(step)
                    if step[0] == "cell" and open_places[step[1]]:
                        end = step
                        break
        if end is None:
            return {pair: n for pair, n in sent.items() if n}
        chain = [end]
        while came_from[chain[-1]] is not None:
            chain.append(came_from[chain[-1]])
        moves = list(zip(chain[1:], chain))
        room = min([free[chain[-1][1]], open_places[end[1]],
                    *[sent[to[1], here[1]] for here, to in moves if to[0] == "group"]])
        for here, to in moves:
            pair, change = ((here[1], to[1]), room) if to[0] == "cell" else ((to[1], here[1]), -room)
            sent[pair] = sent.get(pair, 0) + change
        free[chain[-1][1]] -= room
        open_places[end[1]] -= room


def _fill_hour(groups: pd.DataFrame) -> pd.DataFrame:
    """One weekday and hour: the cell of each run of people (``first`` to ``last``) of every group."""
    cells = {}
    for choice in groups["cells"]:
        cells.update({(c["location_name"], c["queue_name"]): c["places"] for c in choice})
    number = {cell: n for n, cell in enumerate(sorted(cells))}
    choices = [[number[c["location_name"], c["queue_name"]] for c in choice] for choice in groups["cells"]]
    sent = fill_places(groups["people"].tolist(), choices, [cells[cell] for cell in number])
    names, first, rows = list(number), [1] * len(groups), []
    for (group, cell), n in sorted(sent.items()):
        rows.append((groups["day_of_week"].iat[0], groups["hour"].iat[0], groups["kind"].iat[group], first[group], first[group] + n - 1, *names[cell]))
        first[group] += n
    return pd.DataFrame(rows, columns=["day_of_week", "hour", "kind", "first", "last", "location_name", "queue_name"])


def weekly_staff_schedule(t: DataFrame, plan: DataFrame, slots: DataFrame) -> DataFrame:
    """One row per staff member, weekday and hour assigned to a place of the plan; no schedule fills more places.

    ``plan`` is the staffing plan and ``slots`` the long roster.  A person may
    take a place if a roster slot for that queue covers the hour and they have
    served a ticket at that location and queue.  Nobody is in two places at once.
    """
    t = complete_columns(t, "staff", "location_name", "queue_name")
    served = t.where(is_done() & not_null("staff", "location_name", "queue_name")).select("staff", "location_name", "queue_name").distinct()
    places = plan.where(F.col("plan_status") == "ok").select(*CELL, F.col("optimal_staff").alias("places")).where(F.col("places") > 0)
    able = covered_hours(slots).distinct().join(served, ["staff", "queue_name"]).join(places, CELL)
    # one person's choices are at most the planned cells of an hour
    people = able.groupBy("day_of_week", "hour", "staff").agg(
        F.array_sort(F.collect_set(F.struct("location_name", "queue_name", "places"))).alias("cells"))
    people = people.withColumn("kind", F.sha2(F.to_json("cells"), 256))
    groups = people.groupBy("day_of_week", "hour", "kind").agg(F.first("cells").alias("cells"), F.count(F.lit(1)).alias("people"))
    runs = groups.groupBy("day_of_week", "hour").applyInPandas(
        _fill_hour, "day_of_week string, hour int, kind string, first long, last long, location_name string, queue_name string")
    rank = F.row_number().over(Window.partitionBy("day_of_week", "hour", "kind").orderBy("staff"))
    ranked = people.select("day_of_week", "hour", "kind", "staff", rank.alias("rank"))
    return (ranked.join(runs, ["day_of_week", "hour", "kind"]).where(F.col("rank").between(F.col("first"), F.col("last")))
            .select("day_of_week", "hour", "staff", "location_name", "queue_name"))
