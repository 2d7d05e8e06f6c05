"""Keys of a table and dependencies between its columns, searched level by level.

A set of columns determines those that have a single value wherever rows agree on the set.
Sets grow by one column a level. One that holds a key, or a column that its others
determine, can't be minimal and isn't grown further. Most other sets are ruled out without
a look at the rows: if some group of rows agrees on a set but not on another column, the set
doesn't determine that column. Such groups are first looked for in a part of all groups, which keeps
the shuffles of a large table small. What they leave open is tested on all rows, with a few fingerprints a row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.session import written

# Sets are kept as the bits of a long. Their number can double with each column.
MAX_COLUMNS = 60
SETS_PER_PASS = 64
# Groups that are kept to rule sets out; a set that none of them rules out is tested on the rows.
MAX_WITNESSES = 100_000
# About so many rows, in whole groups, are searched for witnesses first.
ROWS_SEARCHED = 20_000
# At most so many groups show that a set doesn't determine all that it might.
GROUPS_SHOWN = 64
GROUP = ("set", "a", "b")


def _grouped(rows: DataFrame, columns: int, bounds: dict[int, int]) -> DataFrame:
    """Every row once for each set: (set, a, b, rest, v0, v1, ...).

    ``a`` and ``b`` are fingerprints of the set and the row's values there, ``rest`` one of the other values within
    the set's bound, and v0, v1, ... one of each value.
    """
    prints = [F.xxhash64(F.lit(salt), F.col(f"v{i}").isNull(), f"v{i}").alias(f"{name}{i}") for i in range(columns) for salt, name in ((0, "v"), (1, "w"))]
    sets = F.array(*[F.struct(F.lit(s).cast("long").alias("set"), F.lit(bound & ~s).cast("long").alias("others")) for s, bound in bounds.items()])
    each = rows.select(*prints).select("*", F.inline(sets))

    def fingerprint(among: str, name: str) -> Column:
        return F.xxhash64("set", *[F.when(F.col(among).bitwiseAND(F.lit(1 << i)) != 0, F.col(f"{name}{i}")).otherwise(0) for i in range(columns)])

    values = [f"v{i}" for i in range(columns)]
    return each.select("set", fingerprint("set", "v").alias("a"), fingerprint("set", "w").alias("b"), fingerprint("others", "v").alias("rest"), *values)


def _single_valued(grouped: DataFrame, columns: int) -> DataFrame:
    """(set, same): for the groups of rows that agree on a set, the columns that have one value there."""
    one_value = [F.min(f"v{i}") == F.max(f"v{i}") for i in range(columns)]
    same = sum(F.when(one, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, one in enumerate(one_value))
    return grouped.groupBy(*GROUP).agg(same.alias("same")).select("set", "same").distinct()


def _counterexamples(grouped: DataFrame) -> DataFrame:
    """Up to GROUPS_SHOWN groups of each set whose rows differ in ``rest``."""
    differing = grouped.groupBy(*GROUP).agg(F.min("rest").alias("least"), F.max("rest").alias("most")).where("least != most")
    return differing.groupBy("set", F.pmod("a", F.lit(GROUPS_SHOWN))).agg(F.min(F.struct("a", "b")).alias("first")).select("set", "first.*")


def _bits(columns: int) -> list[int]:
    return [1 << i for i in range(columns.bit_length()) if columns >> i & 1]


def _grown(closures: dict[int, int], columns: int) -> list[int]:
    """Sets with one column more, whose parts are all in ``closures`` and don't determine the column left out."""
    larger = (s | 1 << i for s in closures for i in range(s.bit_length(), columns))
    return [s for s in larger if all(s ^ bit in closures and not closures[s ^ bit] & bit for bit in _bits(s))]


def column_dependencies(df: DataFrame) -> DataFrame:
    """(kind, determinant, dependent): the smallest keys of the different rows, and the smallest determinants of each column.

    Null equals null and NaN equals NaN. A determinant is its columns' names in table order,
    joined by commas; '' for a column with a single value. Sets that hold a key are no determinants.
    With fewer than two different rows the empty set is a key.
    """
    names = df.columns
    if len(names) > MAX_COLUMNS:
        raise ValueError(f"at most {MAX_COLUMNS} columns can be searched, not {len(names)}")
    every = (1 << len(names)) - 1
    rows = written(df.toDF(*[f"v{i}" for i in range(len(names))]).distinct(), "column_dependencies")
    parts = max(1, rows.count() // ROWS_SEARCHED)
    witnesses = np.zeros(0, np.int64)
    found, smaller, level = [], {}, [0]

    def possible(s: int) -> int:
        return int(np.bitwise_and.reduce(witnesses[(witnesses & s) == s], initial=every))

    def name(s: int) -> str:
        return ",".join(names[bit.bit_length() - 1] for bit in _bits(s))

    def learn(groups: DataFrame, bounds: dict[int, int]) -> None:
        nonlocal witnesses
        groups = written(groups, "column_dependencies")
        for s, same in groups.groupBy("set").agg(F.bit_and("same")).collect():
            bounds[s] &= same
        new = [r[0] for r in groups.select("same").distinct().limit(MAX_WITNESSES).collect()]
        witnesses = np.union1d(witnesses, np.array(new, np.int64))[:MAX_WITNESSES]

    while level:
        # A set determines at least what its parts do.
        least = {s: int(np.bitwise_or.reduce([smaller[s ^ bit] for bit in _bits(s)] or [0])) | s for s in level}
        closures, left, searched = {}, dict.fromkeys(level, every), set()
        while left:
            left = {s: bound & possible(s) for s, bound in left.items()}
            closures |= {s: bound for s, bound in left.items() if bound == least[s]}
            left = {s: bound for s, bound in left.items() if s not in closures}
            tested = {s: left[s] for s in [s for s in left if s not in searched][:SETS_PER_PASS]}
            if tested:
                searched |= tested.keys()
                grouped = _grouped(rows, len(names), tested)
                learn(_single_valued(grouped.where(F.pmod("a", F.lit(parts)) == 0), len(names)), left)
                if parts > 1:
                    continue
            elif left:
                tested = dict(list(left.items())[:SETS_PER_PASS])
                grouped = _grouped(rows, len(names), tested)
                shown = written(_counterexamples(grouped), "column_dependencies")
                refuted = {r[0] for r in shown.select("set").distinct().collect()}
                if refuted:
                    again = _grouped(rows, len(names), {s: left[s] for s in refuted})
                    learn(_single_valued(again.join(F.broadcast(shown), [*GROUP]), len(names)), left)
                tested = tested.keys() - refuted
            closures |= {s: left.pop(s) for s in tested}
        found += [("key", name(s), None) for s, closure in closures.items() if closure == every]
        closures = {s: closure for s, closure in closures.items() if closure != every}
        for s, closure in closures.items():
            known = np.bitwise_or.reduce([smaller[s ^ bit] for bit in _bits(s)] or [0])
            found += [("dependency", name(s), name(bit)) for bit in _bits(closure & ~s & ~int(known))]
        smaller, level = closures, _grown(closures, len(names))
    return df.sparkSession.createDataFrame(found, "kind string, determinant string, dependent string")
