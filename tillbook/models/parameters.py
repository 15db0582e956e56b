"""Pass small sets of model parameters to Spark as literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: list, data_type: str) -> Column:
    """Convert a possibly nested list to one `data_type` constant, not an expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
