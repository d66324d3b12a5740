import os
from pathlib import Path

import pytest

# Python workers import the library too, wherever the tests are started.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, kept string"


@pytest.fixture()
def documents(spark):
    """Build documents from (doc_id, text, lang, source); two extra columns clash with names the operators use."""
    def build(rows):
        return spark.createDataFrame([(i, t, lang, s, len(t or ""), "x", "y") for i, t, lang, s in rows], SCHEMA)
    return build


@pytest.fixture()
def odd(documents):
    """Rows made up for the tests: null, empty, blank, very long, repeated and accented texts, and a missing id."""
    long = " ".join(f"word{i}" for i in range(30_000))
    return documents([(1, None, "en", "a"), (2, "", None, None), (3, " \n\t ", "en", "a"), (4, long, "en", "b"), (5, "Élan vital\nÉlan vital", "fr", "b"),
                      (5, "Élan vital\nÉlan vital", "fr", "b"), (None, "no id here", "en", None), (6, "a", "xx", "c")])
