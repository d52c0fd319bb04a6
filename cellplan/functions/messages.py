"""Error-message columns shared by the validating ingest steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def missing_fields_error(flags: list[tuple[str, Column]]) -> Column:
    """"Missing required fields: ['a', 'b']" listing the names whose flag is true, in order; NULL if none."""
    names = F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags]))
    text = F.concat(F.lit("Missing required fields: ["),
                    F.array_join(F.transform(names, lambda n: F.concat(F.lit("'"), n, F.lit("'"))), ", "),
                    F.lit("]"))
    return F.when(F.size(names) > 0, text)
