"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string"
WORDS = "red green blue stone river cloud paper glass light night seven eleven maple cedar north south wind rain snow fire".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice("abcdefgh") for _ in range(words))


LONG = prose(1, 20_000)
ODD_TEXTS = [None, "", " \n\t ", "a", "word", "\n\n", "naïve café über ÉTÉ", "日本 語", "!!! ###", LONG, LONG, "x" * 50_000, "\x85\xa0 b"]


def odd_docs(spark):
    """Null and repeated ids, odd texts, and columns named like those that operators add."""
    rows = [(i, t, None if i % 3 else "en", "s" if i % 2 else None) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, prose(2, 60), "en", "s"), (3, "a", "en", "s"), (3, "a", "en", "s")]
    df = spark.createDataFrame(rows, SCHEMA)
    clashing = "N_LINES n_dropped keys node component part place key window kept score lang_pred n_words base_failed shingles value spans start rank".split()
    return df.selectExpr("*", *[f"'x' AS {c}" for c in clashing])


def docs(spark, texts, first_id=0):
    return spark.createDataFrame([(first_id + i, t, "en", "s") for i, t in enumerate(texts)], SCHEMA)
