import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, spans int, part double"
SYLLABLES = {
    "en": ["th", "ing", "er", "on", "was", "ly", "ou", "sh"],
    "de": ["sch", "ung", "keit", "ei", "ü", "tz", "en", "ß"],
    "es": ["ción", "ado", "ll", "ñ", "os", "que", "ar", "ez"],
}


def prose(lang: str, words: int, seed: int) -> str:
    """Invented words of one language."""
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented documents: copies, near copies, shared passages, nulls, blanks, repeated rows and ids, clashing columns."""
    rows = [(i, prose(lang, 80, i), lang) for i, lang in enumerate(["en", "de", "es"] * 8)]
    passage = prose("en", 60, 999)
    near = rows[3][1].split(" ")
    near[40] = "changed"
    rows += [
        (100, rows[0][1], "en"), (101, " ".join(near), "en"), (102, rows[1][1], None),
        (103, f"{prose('en', 10, 1)} {passage} {prose('en', 10, 2)}", "en"), (104, f"{prose('es', 10, 3)} {passage}", "es"),
        (105, None, "en"), (106, "", "en"), (107, " \n\t ", None), (108, "1234 !!", "de"), (109, "ab", "en"),
        (110, "x" * 5000, "en"), (111, "é😀" * 300, None), (None, prose("en", 30, 7), "en"), (None, None, None),
        (5, prose("de", 50, 77), "de"), (6, rows[6][1], "en"), (6, rows[6][1], "en"),
    ]
    return spark.createDataFrame([(i, t, lang, None, 0, "x", 1, 0.5) for i, t, lang in rows], COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
