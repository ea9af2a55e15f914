"""Small invented documents that the tests of this folder share."""

import random

SCHEMA = "doc_id long, text string, source string, id string, size string"


def prose(seed: int, n: int = 60) -> str:
    """Invented words; the same seed gives the same text."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ka", "lo", "mi", "ten", "sur", "vo", "dri", "pe"]) for _ in range(r.randint(1, 4)))
                    for _ in range(n))


def documents(spark, rows):
    """Documents with two further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], SCHEMA)


#: NULLs in every column, blank, repeated and very long texts.
ODD = [(None, None, None), (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, prose(4), "b"), (4, prose(4), "b"),
       (5, prose(5, 60_000), "b"), (6, "İstanbul \U0001f600 \x00 word", "c")]
