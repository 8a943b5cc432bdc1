"""Small tables with the odd rows that every text job has to take."""

import random

WORDS = "the of and river stone cloud seven lamp quiet ember north falls maple drift under copper signal window".split()


def prose(n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def odd_rows():
    """Nulls in every column, empty, blank and long texts, repeated rows and a repeated id."""
    long = prose(30_000, 1)
    return [(1, prose(60, 2)), (1, prose(60, 2)), (2, prose(60, 2)), (3, prose(60, 3)), (3, prose(60, 4)), (None, prose(60, 5)),
            (4, None), (5, ""), (6, " \n\t "), (7, long), (8, "Grün 漢字 🙂"), (None, None)]


def odd_documents(spark):
    """The odd rows, with more columns whose names the jobs use themselves."""
    rows = [(i, t, "x", 1, "y", 2.5, True) for i, t in odd_rows()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, node int, part string, score double, label boolean")


def key(row):
    return tuple((x is None, str(x)) for x in row)
