"""Numbers as Java prints them, for the one-line creative report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_double_text(x: Column | str) -> Column:
    """A double as ``Double.toString`` writes it.

    Shortest digits that read back to the same value, at least one digit after the
    point (``0.0``, ``3.5``), and ``d.dddE±n`` when the magnitude is at least 1e7 or
    below 1e-3 (``1.0E7``, ``1.0E-4``).  Spark's double-to-string cast follows the
    same rules, so this stays a JVM-side expression.
    """
    c = F.col(x) if isinstance(x, str) else x
    return c.cast("double").cast("string")


def report_line(key: Column, label: str = "CloudObject") -> Column:
    """``<key> - <label>{click=.., impression=.., win=.., bid=.., conversion=..,
    cost=.., revenue=..}`` from the seven measure columns in scope.

    A null key is written as ``null``.
    """
    parts = [F.coalesce(key, F.lit("null")), F.lit(f" - {label}{{")]
    fields = [("click", False), ("impression", False), ("win", False), ("bid", False),
              ("conversion", False), ("cost", True), ("revenue", True)]
    for i, (name, is_money) in enumerate(fields):
        text = java_double_text(name) if is_money else F.col(name).cast("string")
        parts += [F.lit(("" if i == 0 else ", ") + name + "="), text]
    parts.append(F.lit("}"))
    return F.concat(*parts)
