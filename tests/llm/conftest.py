import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, kind string, found string"
SYLLABLES = {
    "en": ["the", "ing", "th", "er", "and", "ly", "ou", "sh"],
    "de": ["sch", "ein", "ung", "der", "ich", "zu", "keit", "ü"],
    "fr": ["eau", "que", "les", "oi", "è", "ment", "aux", "ré"],
}


@pytest.fixture(scope="session")
def prose():
    """Invented prose: a function of language, number of words and seed."""

    def make(lang, n_words, seed):
        rng = random.Random(f"{lang}{seed}")
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n_words)]
        return " ".join(w + rng.choice(["", "", "", "", ",", ".\n"]) for w in words)

    return make


@pytest.fixture(scope="session")
def corpus(prose):
    """Made-up documents with copies, near copies, a shared passage, nulls, empty, tiny and very long texts."""
    langs = ["en", "de", "fr"]
    rows = [(i, prose(langs[i % 3], 40 + 7 * i, i), langs[i % 3]) for i in range(45)]
    passage = prose("en", 60, "shared")
    rows += [(100 + i, f"{prose('en', 30, 200 + i)} {passage} {prose('en', 25, 300 + i)}", "en") for i in range(6)]
    base = prose("de", 200, "base").split()
    for i in range(12):
        words = list(base)
        for at in random.Random(i).sample(range(200), i % 6):
            words[at] = f"neu{i}x{at}"
        rows.append((200 + i, " ".join(words), "de"))
    rows += [(300, None, "en"), (301, "", None), (302, "  \n\t ", "en"), (303, "one two", None), (304, "ONE two", "en"), (305, "12 34 !!", "en")]
    rows += [(306, "x" * 50_000, None), (307, prose("fr", 30_000, "long"), "fr"), (308, "again and\n" * 400, "en"), (309, rows[3][1], "en")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus as a table with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "a/b.txt", "k", "f") for i, t, lang in corpus], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
