"""Small tables for the text operators' tests."""

# Made-up words for made-up texts.
WORDS = [a + b + c for a in "bdfglmnprst" for b in ("a", "e", "i", "o", "u", "ai") for c in ("n", "r", "st", "ld", "ve")]


def words(random, count):
    return [random.choice(WORDS) for _ in range(count)]


def documents(spark, rows):
    """(doc_id, text) rows with columns whose names clash with those the operators use inside."""
    return spark.createDataFrame(
        [(i, t, "x", "src0", 1, 2, "k") for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long, digest long, key string",
    )
