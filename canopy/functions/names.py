"""Run names: ``lcrf-e<memory>g-x<executors>-f<fraction>``.

A run name carries the executor memory in GB, the executor count and the
sample fraction in its shortest decimal form (0.1, 0.05).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_NAME_PATTERN = r"^lcrf-e([0-9]+)g-x([0-9]+)-f([0-9]*\.?[0-9]+)$"


def fraction_text(fraction: float) -> str:
    """Shortest decimal text that reads back as the same double (0.1, 0.05, 1.0)."""
    return repr(float(fraction))


def run_name(memory_gb: int, executors: int, fraction: float) -> str:
    return f"lcrf-e{int(memory_gb)}g-x{int(executors)}-f{fraction_text(fraction)}"


def parsed_run_name(name: str | Column = "run_name") -> tuple[Column, Column, Column, Column]:
    """(parses, memory, executors, fraction) columns of a run name; the last three null if it does not parse."""
    c = F.col(name) if isinstance(name, str) else name
    ok = F.coalesce(c.rlike(RUN_NAME_PATTERN), F.lit(False))

    def part(i: int, kind: str) -> Column:
        return F.when(ok, F.regexp_extract(c, RUN_NAME_PATTERN, i).try_cast(kind))

    return ok, part(1, "bigint"), part(2, "bigint"), part(3, "double")
