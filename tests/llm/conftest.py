import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, size string"

#: Made up for the tests: nulls, blanks, repeated rows and columns that share names with results.
ODD = [
    (1, None, "en", "a", None, "x", "y"),
    (2, "", None, None, 0, None, None),
    (3, " \n\t ", "en", "a", 4, None, None),
    (4, "one", "en", "b", 3, "x", "y"),
    (5, "one", "de", "b", 3, "x", "y"),
    (6, "the same six words stand here", "en", "a", 1, "x", "y"),
    (6, "the same six words stand here", "en", "a", 1, "x", "y"),
    (7, "long " * 20000, "en", "c", 1, "x", "y"),
    (None, "no id but some words in a row", "en", "c", 1, "x", "y"),
]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
