"""Text normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _lower_and_normalize(text: pd.Series) -> pd.Series:
    return text.str.lower().str.normalize("NFC")


def normalized_name_key(name: Column) -> Column:
    """Build a matching key by normalising a name's spacing, case and Unicode form.

    Spark has no Unicode normalisation, so that step runs in a pandas UDF. Deduplicate names first.
    """
    return _lower_and_normalize(F.regexp_replace(F.trim(name), " +", " "))
