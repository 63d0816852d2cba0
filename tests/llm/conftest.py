"""Small documents, invented for these tests, with the odd rows that operators must stand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from texts import prose

@pytest.fixture(scope="session")
def documents(spark):
    """Plain, copied, nearly copied, overlapping, repeated, empty, blank, NULL and very long texts."""
    base, passage = prose(1, 300), prose(2, 60)
    near = [w if i % 40 else "changed" for i, w in enumerate(base)]
    texts = [" ".join(base), " ".join(base), "\t".join(near), " ".join(base) + "  ",
             " ".join(prose(3, 80) + passage), " ".join(passage + prose(4, 90)), "", " \n ", None, "one",
             "One", "a b c " * 60, "é" * 300 + " " + "x" * 5000, "\n".join(["same line here"] * 30),
             " ".join(prose(5, 20_000)), " ".join(passage * 3)]
    rows = [(i, t, "en", f"site{i % 3}") for i, t in enumerate(texts)]
    rows += [rows[4], (None, "a document without an id", None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    # Names that operators might use for columns of their own.
    return frame.withColumns({"kept": F.lit("extra"), "key": F.lit(1), "size": F.lit("x")})
