"""Secret scan: candidate strings by pattern, false positives removed by a random forest.

Candidates are long strings that mix letters and digits, and shorter values assigned to
names such as ``password``. A random forest, trained on labelled findings, judges each by
its length, the transitions between kinds of characters, how much of it dictionary words
cover, the path of its file and the words next to it. Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.batches import checkpointed, hashed_sample

# The bounded sample that a forest is trained on, and its dictionary.
SAMPLE_FINDINGS, DICTIONARY_WORDS = 20_000, 300

NAMES = r"(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credentials?)"
ASSIGNED = rf"""(?i:{NAMES})["']?\s{{0,2}}[:=]\s{{0,2}}["']?"""
LONG = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}"
CANDIDATE = rf"""{LONG}|{ASSIGNED}[^\s"'<>]{{6,}}"""
AROUND = 48  # characters of context on each side

CREDENTIAL_WORDS = r"(?i)password|passwd|pwd|secret|token|key|auth|bearer|credential|private|login"
HARMLESS_WORDS = r"(?i)sha-?\d*|md5|commit|checksum|hash|digest|uuid|guid|version|revision|example|sample|placeholder|test|dummy|build|etag"
HARMLESS_PATHS = r"(?i)(^|[/._-])(tests?|fixtures?|examples?|samples?|docs?|mocks?|vendor|lock)([/._-]|$)"
FEATURES = ["length", "digits", "capitals", "transitions", "repeated", "covered", "harmless_path", "credential_words", "harmless_words", "quoted"]

FINDINGS = "doc_id long, place int, preview string, n_chars int, value_sha256 string, score double, is_secret boolean"


class SecretModel(NamedTuple):
    """The forest, None if there was nothing to learn from, and its dictionary."""

    forest: RandomForestClassificationModel | None
    dictionary: list[str]


def candidates(texts: DataFrame) -> DataFrame:
    """One row per candidate of ``texts`` (columns ``text`` and any others, which are
    kept): ``place`` in the text (from 0), ``value`` and the context ``before`` and
    ``after`` it."""
    kept = [name for name in texts.columns if name != "text"]
    found = texts.filter(F.col("text").rlike(CANDIDATE)).select(*kept, F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"), F.split("text", CANDIDATE, -1).alias("between"))
    context = F.transform("between", lambda part: F.struct(F.right(part, F.lit(AROUND)).alias("end"), F.left(part, F.lit(AROUND)).alias("start")))
    rows = found.select(*kept, "values", context.alias("around")).select(*kept, "around", F.posexplode("values").alias("place", "match"))
    name = F.regexp_extract("match", rf"^{ASSIGNED}", 0)
    at = F.col("place")
    return rows.select(*kept, "place", F.regexp_replace("match", rf"^{ASSIGNED}", "").alias("value"),
                       F.concat(F.get("around", at)["end"], name).alias("before"), F.get("around", at + 1)["start"].alias("after"))


def share_removed(value: Column, pattern: str) -> Column:
    """The share of a string's characters that the pattern matches."""
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.greatest(F.length(value), F.lit(1))


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Candidates with the columns named in ``FEATURES``."""
    value, length = F.col("value"), F.greatest(F.length("value"), F.lit(1))
    runs = F.length(F.regexp_replace(value, "[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+", "x"))
    return found.withColumns({
        "length": F.length("value").cast("double"),
        "digits": share_removed(value, "[0-9]"),
        "capitals": share_removed(value, "[A-Z]"),
        "transitions": runs / length,
        "repeated": share_removed(value, r"(.)\1+"),
        "covered": share_removed(F.lower(value), "|".join(dictionary)) if dictionary else F.lit(0.0),
        "harmless_path": F.coalesce(F.col("path").rlike(HARMLESS_PATHS), F.lit(False)).cast("double"),
        "credential_words": F.regexp_count("before", F.lit(CREDENTIAL_WORDS)).cast("double"),
        "harmless_words": (F.regexp_count("before", F.lit(HARMLESS_WORDS)) + F.regexp_count("after", F.lit(HARMLESS_WORDS)) + F.regexp_count("value", F.lit(HARMLESS_WORDS))).cast("double"),
        "quoted": F.col("before").rlike("[\"']$").cast("double"),
    })


def train_secrets(findings: DataFrame, trees: int = 40, depth: int = 8) -> SecretModel:
    """Train on labelled findings: ``path``, ``text`` around one candidate, ``is_secret``.

    Up to ``SAMPLE_FINDINGS`` distinct ones are used, picked by a hash of the text; rows
    without text or label are passed over and other columns not read. The dictionary is the
    most frequent longer words of their texts.
    """
    rows = findings.select(findings["path"].cast("string").alias("path"), "text", findings["is_secret"].cast("double").alias("label"))
    labelled = checkpointed(hashed_sample(rows.filter("text IS NOT NULL AND label IS NOT NULL").distinct(), SAMPLE_FINDINGS, "text", "path", "label"))
    words = labelled.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![\w+/=-])[a-z]{4,12}(?![\w+/=-])"), F.lit(0))).alias("word"))
    dictionary = [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]
    judged = with_features(candidates(labelled), dictionary)
    if judged.isEmpty():
        return SecretModel(None, [])
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featuresCol="features", labelCol="label")
    return SecretModel(forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(judged)), sorted(dictionary, key=lambda w: (-len(w), w)))


def scan_secrets(docs: DataFrame, model: SecretModel, id_column: str = "doc_id", text_column: str = "text", path_column: str | None = None) -> DataFrame:
    """Every candidate of every text with its judgement: ``doc_id``, ``place`` (its number
    in the text), ``preview`` (its first four characters), ``n_chars``, ``value_sha256``,
    ``score`` (how likely a secret) and ``is_secret`` (from 0.5 on).

    Values themselves are not returned. Null and empty texts have no candidates; repeated
    rows give repeated findings; null ids and paths are allowed. Other columns are not read.
    Without anything learned, no candidate can be judged and there are no findings.
    """
    if model.forest is None:
        return docs.sparkSession.createDataFrame([], FINDINGS)
    path = docs[path_column].cast("string") if path_column else F.lit(None).cast("string")
    found = candidates(docs.select(docs[id_column].cast("long").alias("doc_id"), path.alias("path"), docs[text_column].alias("text")))
    judged = model.forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(found, model.dictionary)))
    score = vector_to_array("probability")[1]
    return judged.select("doc_id", "place", F.left("value", F.lit(4)).alias("preview"), F.length("value").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"), score.alias("score"), (score >= 0.5).alias("is_secret"))
