"""Column functions that run Python over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def per_text(make: Callable[[], Callable[[str | None], Any]], returns: str) -> Callable:
    """A column function that applies ``make()`` to each text of a column.

    ``make`` is called once per task, so it can load tables or models. Only
    the text column travels to Python; the other columns stay in Spark.
    """
    declared = T.DataType.fromDDL(returns)
    kind = to_arrow_type(declared)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for texts in batches:
            yield pa.array([function(x.as_py()) for x in texts], kind)

    # Spark would run a deterministic function again for each filter on its result.
    return F.arrow_udf(run, declared).asNondeterministic()
