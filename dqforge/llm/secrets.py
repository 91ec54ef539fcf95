"""Secret scanning with a random forest that removes false positives.

Two kinds of strings are candidates: long ones with a digit, wherever they
stand, and anything of six characters or more that is assigned to a name like
``password``. Most are harmless: commit ids, checksums, part numbers,
placeholders. Each candidate is described by its length, how its characters
follow each other, how much of it dictionary words cover, where it was found and
the words around it; a forest trained on labelled findings then tells
credentials from the rest. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A long candidate has at least 16 characters, a digit among them; dots may join its parts, and it may be padded with ``=``.
_LONG = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_.-]*+[0-9])(?=[A-Za-z0-9+/_.-]{16})[A-Za-z0-9+/_-]++(?:\.[A-Za-z0-9+/_-]++)*+={0,2}"
# What follows a name like these and ``=`` or ``:`` is a candidate whatever it looks like.
_NAMED = (
    r"(?<=[:=]\s{0,2}[\"']?)(?<=(?i:passphrase|password|passwd|pwd|secret|token|key|credentials?|auth|bearer)[\"']?\s{0,2}[:=]\s{0,2}[\"']?)"
    r"(?![\"'\s:=])[^\s\"'<>,;]{5,}[^\s\"'<>,;.:!?)]"
)
_VALUE = rf"(?:{_NAMED}|{_LONG})"
# Up to two words before it belong to the match; the word after it is only looked at.
_FINDING = rf"(?<![\w.-])((?:[\w.-]{{1,40}}+[^\w.-]{{1,5}}+){{0,2}}?)({_VALUE})(?=[^A-Za-z]{{0,4}}([A-Za-z]{{0,20}}))"

# Words that make up names and placeholders rather than keys.
DICTIONARY = (
    "account admin api app build change code commit config data default demo dummy example file final hash image index item key "
    "level link list main master model name node order page part path placeholder product record release report request sample "
    "secret section server session stable string system table test text time token update user value version word your"
).split()
SECRET_WORDS = "api apikey auth bearer credential credentials key passphrase passwd password private pwd secret token".split()
HARMLESS_WORDS = "build checksum commit digest file hash id invoice isbn md5 number order page part ref revision serial sha1 sha256 tracking uuid version".split()
HARMLESS_PATHS = "doc docs example examples fixture fixtures sample samples test tests vendor".split()

FEATURES = (
    "length", "digits", "upper", "changes", "hex_only", "distinct", "repeats", "dictionary",
    "assigned", "secret_before", "harmless_before", "secret_after", "harmless_path", "path_depth",
)
TREES = 40
DEPTH = 8
KEPT_FROM = 0.5


def find_candidates(documents: DataFrame, text: str = "text", path: str = "source", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every candidate of every whole text: the kept columns, value, before, after, path."""
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    parts = [F.regexp_extract_all(content, F.lit(_FINDING), F.lit(i)).alias(name) for i, name in enumerate(("before", "value", "after"), 1)]
    # Most texts have no candidate; the search for neighbouring words runs only on those that do.
    documents = documents.where(content.rlike(_VALUE))
    rows = documents.select(*(F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)), F.col(path).cast("string").alias("path"), F.inline(F.arrays_zip(*parts)))
    return rows.select(*(F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)), "value", "before", "after", F.coalesce("path", F.lit("")).alias("path"))


def _share(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)) / F.length(value)


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^a-z0-9]+")


def _among(words: Column, known: list[str]) -> Column:
    return F.arrays_overlap(words, F.array(*map(F.lit, known))).cast("double")


def with_features(candidates: DataFrame) -> DataFrame:
    """Candidates with the numbers that describe them."""
    value = F.col("value")
    letters = F.regexp_extract_all(F.lower(value), F.lit("[a-z]{3,}"), F.lit(0))
    covered = F.aggregate(
        F.filter(letters, lambda w: w.isin(*DICTIONARY)), F.lit(0), lambda total, w: total + F.length(w)
    )
    numbers = {
        "length": F.length(value).cast("double"),
        "digits": _share(value, "[0-9]"),
        "upper": _share(value, "[A-Z]"),
        "changes": _share(value, "(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "hex_only": value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "repeats": _share(value, r"(.)(?=\1)"),
        "dictionary": covered / F.length(value),
        "assigned": F.col("before").rlike(r"[:=]\s*[\"']?$").cast("double"),
        "secret_before": _among(_words(F.col("before")), SECRET_WORDS),
        "harmless_before": _among(_words(F.col("before")), HARMLESS_WORDS),
        "secret_after": _among(_words(F.col("after")), SECRET_WORDS),
        "harmless_path": _among(_words(F.col("path")), HARMLESS_PATHS),
        "path_depth": F.regexp_count("path", F.lit("/")).cast("double"),
    }
    return candidates.withColumns({f"f_{name}": F.coalesce(column.cast("double"), F.lit(0.0)) for name, column in numbers.items()})


def _assembled(candidates: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"f_{n}" for n in FEATURES], outputCol="features").transform(with_features(candidates))


def train(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH) -> RandomForestClassificationModel | None:
    """Fit the forest on labelled texts: text, source (its path) and is_secret.

    Every candidate in a text takes the text's label. There is no model unless both labels occur.
    """
    rows = _assembled(find_candidates(labelled.where("is_secret IS NOT NULL"), keep=("is_secret",))).withColumn("label", F.col("is_secret").cast("double"))
    if rows.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(rows.select("features", "label"))


def scan(documents: DataFrame, model: RandomForestClassificationModel | None, key: str = "doc_id") -> DataFrame:
    """Judge every candidate of every whole text.

    Gives doc_id, value, before, probability, is_secret. A null or empty text
    has no candidates, and a value that occurs twice gives two rows. Rows are
    independent: repeated rows and null ids come back as they are. Without a
    model, candidates are listed with a null probability and judgement.
    """
    candidates = find_candidates(documents, keep=(key,))
    if model is None:
        probability = F.lit(None).cast("double")
    else:
        candidates, probability = model.transform(_assembled(candidates)), vector_to_array("probability")[1]
    return candidates.select(F.col(key).alias("doc_id"), "value", "before", probability.alias("probability"), (probability >= KEPT_FROM).alias("is_secret"))
