"""Scan texts for secrets and remove false positives with a random forest.

A finding is a long run of the characters that keys and tokens consist of, or a
value of any length that is assigned to a name like password. Most are none: long
words, numbers, identifiers. A random forest, trained on labelled
findings, tells them apart by length, changes between kinds of characters, the
share of dictionary words, the path of the text and the neighbouring words.

Everything runs as column expressions and MLlib stages inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relayscore.llm.frames import written

NAMES = "(?i:token|secret|password|passwd|api_?key|access_?key|private_?key)"
# What stands between such a name and its value.
ASSIGNS = r"""(?>\W{0,3}?[=:]{1,3}>?)\s*+(?:\\?["'])?+(?i:bearer\s++)?+"""
# Up to the closing quote of the line; without quotes up to white space or a separator.
ASSIGNED = (
    r"""(?:(?<=")[^"\s\\](?:[^"\r\n]*[^"\\\r\n])?(?=\\?")|(?<=')[^'\s\\](?:[^'\r\n]*[^'\\\r\n])?(?=\\?')"""
    r"""|[^\s"'<>),;&\]}]*[^\s"'<>),;&\]}.:?\\])"""
)
# An equals sign behind a run is padding, unless it assigns something to the run.
LONG_RUN = rf"(?<![A-Za-z0-9_+/\-])[A-Za-z0-9_+/\-]{{16,}}+(?:(?<!{NAMES})={{1,2}}(?![A-Za-z0-9_+/\-]))?+"
CANDIDATE = rf"(?=\W)(?<={NAMES}){ASSIGNS}{ASSIGNED}|{LONG_RUN}"
CHANGE = (
    r"(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])|(?<=[A-Za-z0-9])(?=[^A-Za-z0-9])"
)
ASSIGNMENT = f"{NAMES}{ASSIGNS}$"
CONTEXT_CHARS = 48
DICTIONARY_WORDS = 2_000
# About so many labelled findings train the forest.
TRAINING_ROWS = 50_000
HASHED_WORDS = 64
# Changes between kinds of characters, as a share of the length, from which a run may be a key.
KEY_CHANGES = 0.1
NUMBERS = ["n_chars", "changes", "digits", "capitals", "different", "vowels", "known_letters"]


def findings(docs: DataFrame) -> DataFrame:
    """One row per candidate: doc_id, path, start, value and the text before and after it.

    ``docs`` has doc_id, text and path. The text is split at the candidates, so
    the pieces between them are their surroundings. Null and empty texts have no
    candidates.
    """
    matches = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    pieces = F.split("text", CANDIDATE, -1)
    found = docs.select("doc_id", "path", matches.alias("matches"), pieces.alias("pieces")).where(F.size("matches") > 0)
    found = found.withColumn("row", F.monotonically_increasing_id())
    piece, match = (lambda i: F.get("pieces", i)), (lambda i: F.get("matches", i))
    # The match of an assigned value begins with the signs that assign it.
    signs = lambda m: F.regexp_extract(m, f"^{ASSIGNS}", 0)
    at = F.transform(
        "matches",
        lambda m, i: F.struct(
            F.substring(m, F.length(signs(m)) + 1, F.length(m)).alias("value"),
            F.right(F.concat_ws("", piece(i - 1), match(i - 1), piece(i), signs(m)), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.concat_ws("", piece(i + 1), match(i + 1), piece(i + 2)), F.lit(CONTEXT_CHARS)).alias("after"),
            i.alias("number"),
            F.length(piece(i)).alias("gap"),
            F.length(m).alias("length"),
            F.length(signs(m)).alias("signs"),
        ),
    )
    each = found.select("doc_id", "path", "row", F.explode(at).alias("f")).select("doc_id", "path", "row", "f.*")
    # One running sum per text tells where its matches lie, however many it has.
    so_far = Window.partitionBy("row").orderBy("number")
    start = F.sum(F.col("gap") + F.col("length")).over(so_far) - F.col("length") + F.col("signs")
    return each.select("doc_id", "path", "value", "before", "after", start.cast("int").alias("start"))


def common_words(docs: DataFrame, n: int = DICTIONARY_WORDS) -> list[str]:
    """The ``n`` most frequent words of four letters or more over all texts."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(F.length("word") >= 4)
    counted = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(n)
    return [r["word"] for r in counted.collect()]


def assigned_to_secret_name(before: Column) -> Column:
    """Whether a value is assigned to a name like token, password or api_key: a label for a start."""
    return F.coalesce(before.rlike(ASSIGNMENT), F.lit(False))


def own_labels(found: DataFrame) -> DataFrame:
    """``found``, rows of ``with_features``, with is_secret as far as the findings themselves tell it.

    Values assigned to the name of a secret are secrets. Of the others, those that
    mix digits and letters as keys do may be secrets too and get null; long words,
    numbers and the like are none.
    """
    like_a_key = (F.col("digits") > 0) & (F.col("digits") < 1) & (F.col("changes") >= KEY_CHANGES)
    named = assigned_to_secret_name(F.col("before"))
    return found.withColumn("is_secret", F.when(named, True).when(~like_a_key, False))


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the numbers and neighbouring words that the forest looks at."""
    value, n = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / n
    parts = F.array_distinct(F.regexp_extract_all(F.lower(value), F.lit(r"\p{L}{4,}"), F.lit(0)))
    known = F.array_intersect(parts, F.lit(dictionary)) if dictionary else F.array().cast("array<string>")
    last_word = F.lower(F.regexp_extract("before", r"(\p{L}+)[^\p{L}]*$", 1))
    next_word = F.lower(F.regexp_extract("after", r"^[^\p{L}]*(\p{L}+)", 1))
    return found.withColumns(
        {
            "n_chars": n.cast("double"),
            "changes": share(CHANGE),
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "different": F.size(F.array_distinct(F.split(value, ""))) / n,
            "vowels": share("(?i)[aeiou]"),
            "known_letters": F.aggregate(known, F.lit(0), lambda s, w: s + F.length(w)) / n,
            "word_before": F.coalesce(last_word, F.lit("")),
            "word_after": F.coalesce(next_word, F.lit("")),
            "folder": F.coalesce(F.regexp_extract("path", r"^(.*?)[^/]*$", 1), F.lit("")),
            "file_type": F.coalesce(F.regexp_extract("path", r"\.(\w+)$", 1), F.lit("")),
        }
    )


def fit_forest(labelled: DataFrame, trees: int = 30, depth: int = 8, training_rows: int = TRAINING_ROWS):
    """A forest trained on ``labelled``, rows of ``with_features`` with is_secret, or None without both labels.

    About ``training_rows`` rows are used, chosen by a hash of their content.
    """
    labelled = labelled.withColumn("label", F.col("is_secret").cast("double")).where("label is not null")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    # Secrets are rare, so both kinds get half of the rows and equal weight.
    drawn = {k: min(1.0, training_rows / 2 / n) for k, n in sizes.items()}
    chance = F.when(F.col("label") == 1, drawn[1.0]).otherwise(drawn[0.0])
    weight = F.when(F.col("label") == 1, 1 / (sizes[1.0] * drawn[1.0])).otherwise(1 / (sizes[0.0] * drawn[0.0]))
    sample = labelled.where(F.pmod(F.xxhash64("value", "before", "after"), F.lit(1_000_000)) < chance * 1_000_000)
    words = FeatureHasher(
        inputCols=["word_before", "word_after", "folder", "file_type"], outputCol="words", numFeatures=HASHED_WORDS
    )
    stages = [
        words,
        VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, weightCol="weight"),
    ]
    return Pipeline(stages=stages).fit(sample.withColumn("weight", weight * 1000))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """One row per finding: doc_id, start, value, score and is_secret.

    ``docs`` has doc_id, text and path. ``labelled`` holds reviewed findings with
    value, before, after, path and is_secret; without it the findings themselves
    are the training rows, as far as ``own_labels`` can label them. ``score`` is
    the forest's probability; if the labels are all alike there is nothing to
    learn, and every finding keeps its label as its score, or 0.5 without one.
    Repeated rows give repeated findings, null texts none.
    """
    dictionary = common_words(docs)
    found = written(with_features(findings(docs), dictionary), "findings")
    own = own_labels(found)
    forest = fit_forest(own if labelled is None else with_features(labelled, dictionary))
    if forest is None:
        scored = own.withColumn("score", F.coalesce(F.col("is_secret").cast("double"), F.lit(0.5)))
    else:
        scored = forest.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "value", "score", (F.col("score") >= 0.5).alias("is_secret"))
