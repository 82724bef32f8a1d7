"""Channel label normalisation for matching spelling variants."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def normal_form_of(label: str) -> str:
    """Normalise a label to lowercase Unicode NFKC, keeping only letters and decimal digits."""
    normalised = unicodedata.normalize("NFKC", label).lower()
    return "".join(char for char in normalised if char.isalpha() or char.isdecimal())


def normalise_label(label: str) -> Column:
    """Apply `normal_form_of` to a column. Spark has no NFKC, so this uses a UDF; run it on distinct labels only."""

    @pandas_udf("string")
    def normalise(labels: pd.Series) -> pd.Series:
        return labels.map(normal_form_of, na_action="ignore")

    return normalise(label)
