"""Keep later filters from re-running an expensive decode.

Catalyst pushes a filter below the projection that computes its columns,
substituting the projection's expressions into the predicate. For a JSON
decode that means parsing every message once for the filter and again for
the projection. Passing the decoded columns through a one-row ``inline``
makes them generator output, which predicates cannot be pushed beneath, so
each message is parsed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with filters above kept above."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
