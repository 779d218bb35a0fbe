"""Small document tables with nulls, empty and long texts, copies, and clashing column names."""

import random

WORDS = "the of and river stone lamp winter garden letter paper window orange silver music market bridge".split()


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(50)) * (r.random() < 0.5) for _ in range(n))


def odd_rows():
    """(doc_id, text, lang, source): made up for the tests."""
    long = prose(1, 30_000)
    base = prose(2, 120)
    return [
        (0, base, "en", "a"), (1, base.replace(" ", "\n\t", 5), "en", "a"), (2, None, None, None), (3, "", "de", "a"),
        (4, " \n\t ", "de", "b"), (5, long, "en", "b"), (5, long, "en", "b"), (None, "no id here", "en", None),
        (None, base, None, "b"), (7, prose(7, 60) + "\n" + base, "fr", "a"), (8, "été " * 30, "fr", "a"),
        (9, "x" * 50_000, "en", "a"), (10, "\u0000 \U0001F600 ok", "en", "a"),
    ]


SCHEMA = "doc_id long, text string, lang string, source string"


def frame(spark, rows=None):
    """The rows with extra columns named like those that operators use inside."""
    df = spark.createDataFrame(odd_rows() if rows is None else rows, SCHEMA)
    return df.selectExpr("*", "1 as id", "'k' as kept", "2 as counts", "'d' as digest", "3 as row", "4 as part",
                         "'c' as copy_no", "5 as shuffle_key", "'e' as text_to_encode", "6 as stratum")
