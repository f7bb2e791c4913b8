"""The library's only Python-side column function, shipped to workers by value.

Spark has no Unicode normalisation function, so keyword normalisation runs as an
Arrow-batched pandas UDF. The module is registered with cloudpickle to be pickled by
value, so executors do not need the library installed to run it.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def normalise_keyword_text(s):
    """NFKC, lower case, trim and collapse white space; empty results become None."""
    import unicodedata
    if s is None:
        return None
    out = " ".join(unicodedata.normalize("NFKC", s).lower().split())
    return out or None


@pandas_udf(T.StringType())
def normalise_keyword(s: pd.Series) -> pd.Series:
    """Normalise search keywords (NFKC, lower case, white space trimmed and collapsed)."""
    return s.map(normalise_keyword_text, na_action="ignore")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
