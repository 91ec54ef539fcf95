"""The formats that text columns are written in, and rules made from them.

A value's shape names the class of each character: digit, upper case, lower
case, beyond ASCII, or the character itself. Shapes form a tree: above them are
the same ones without lengths, then with letters of both cases merged, then
letters with digits, then with dots, hyphens and underscores, then with spaces,
and on top any text at all. Each format of the tree matches exactly the values
below it.

Of all ways to cover a column with formats of its tree, the one is chosen that
describes the column in the fewest bits: those that write down the formats, name
each value's format, and fill in what the format leaves open. So an order number
keeps its exact length, while free text ends up as one broad format.

The values are only read to count their shapes; all else works on these counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqforge.functions.frames import union_all
from dqforge.operators.authoring import quoted
from dqforge.session import checkpoint_root

# A format that fewer of a column's values have is an exception, not a rule.
LEAST_SHARE = 0.01

# Stand-ins for classes of characters. Values can't contain them, as characters beyond ASCII become one of them.
DIGIT, UPPER, LOWER, WIDE, LETTER, WORD, TOKEN, PHRASE, ANY = map(chr, range(0xE001, 0xE00A))

CLASS_PATTERNS = {
    DIGIT: "[0-9]",
    UPPER: "[A-Z]",
    LOWER: "[a-z]",
    WIDE: "[^ -~]",
    LETTER: "[A-Za-z]",
    WORD: "[A-Za-z0-9]",
    TOKEN: "[A-Za-z0-9._-]",
    PHRASE: "[A-Za-z0-9._ -]",
}
ANY_PATTERN = "(?s).*"

# How the shapes of one level become those of the next: (what is replaced, by what).
MERGES = (
    (f"([{DIGIT}{UPPER}{LOWER}{WIDE}])\\1+", "$1"),
    (f"[{UPPER}{LOWER}]+", LETTER),
    (f"[{DIGIT}{LETTER}]+", WORD),
    (f"[{WORD}._-]+", TOKEN),
    (f"[{TOKEN} ]+", PHRASE),
    ("(?s)^.*$", ANY),
)

# Hundredths of a bit that a character costs at each level, the logarithm of its class's size. A character that the format
# spells out costs nothing.
KINDS = {"digits": f"[^{DIGIT}]", "letters": f"[^{UPPER}{LOWER}]", "wide": f"[^{WIDE}]", "joiners": "[^._-]", "spaces": "[^ ]", "marks": f"[{DIGIT}{UPPER}{LOWER}{WIDE}._ -]"}
COSTS = (
    (332, 470, 2009, 0, 0, 0),
    (332, 470, 2009, 0, 0, 0),
    (332, 570, 2009, 0, 0, 0),
    (595, 595, 2009, 0, 0, 0),
    (602, 602, 2009, 602, 0, 0),
    (604, 604, 2009, 604, 604, 0),
    (657, 657, 2009, 657, 657, 657),
)
# What each run costs a value if its format leaves the length open. This is little, so that lengths are only kept where they hardly vary.
LENGTH_COST = 50
# What each symbol of a format costs, and each length that it states.
SYMBOL_COST = 800


def _shape(value: Column) -> Column:
    for symbol in (WIDE, DIGIT, UPPER, LOWER):
        value = F.regexp_replace(value, CLASS_PATTERNS[symbol], symbol)
    return value


def _own_cost(level: int) -> Column:
    """What a format costs that covers all values below it."""
    runs = F.regexp_replace("shape", *map(F.lit, MERGES[0]))
    lengths = F.length(F.regexp_replace(runs, F.lit("[ -~]"), F.lit("")))
    stating = (F.length(runs) + (lengths if level == 0 else 0)) * SYMBOL_COST
    naming = F.floor(F.log2(F.col("total") / F.col("row_count")) * 100 + 1e-6) * F.col("row_count")
    filling = sum(F.col(kind) * cost for kind, cost in zip(KINDS, COSTS[level]))
    return stating + naming + filling + (lengths * F.col("row_count") * LENGTH_COST if level else 0)


def _pattern(shape: Column, level: Column) -> Column:
    """A shape as a regular expression for the whole value."""
    classes = F.create_map(*[F.lit(part) for pair in CLASS_PATTERNS.items() for part in pair])

    def part(run: Column) -> Column:
        known = F.try_element_at(classes, F.substring(run, 1, 1))
        times = F.when(level > 0, "+").when(F.length(run) > 1, F.concat(F.lit("{"), F.length(run).cast("string"), F.lit("}"))).otherwise("")
        # A quotation mark is written as a code, so that the pattern fits into an SQL text.
        spelled = F.regexp_replace(F.regexp_replace(run, r"([\\^$.|?*+()\[\]{}-])", r"\\$1"), "'", r"\\x27")
        return F.coalesce(F.concat(known, times), spelled)

    runs = F.regexp_extract_all(shape, F.lit(f"(([{''.join(CLASS_PATTERNS)}])\\2*|[ -~])"), F.lit(1))
    return F.when(shape == ANY, ANY_PATTERN).otherwise(F.array_join(F.transform(runs, part), ""))


def text_formats(tables: Mapping[str, DataFrame], least_share: float = LEAST_SHARE) -> DataFrame:
    """The formats of every text column: table_name, column_name, format, row_count, row_share, example, usual.

    ``format`` is a regular expression for the whole value; each value that is
    not null has exactly one of its column's formats. ``row_share`` is the part
    of these values that has it, ``example`` the smallest of them, and a format
    is ``usual`` if its share is at least ``least_share``. A column without
    values has no formats. Columns of other types are ignored.
    """
    values = []
    for name, frame in tables.items():
        texts = [f.name for f in frame.schema.fields if isinstance(f.dataType, T.StringType)]
        if texts:
            columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(quoted(c)).alias("value")) for c in texts])
            values.append(frame.select(F.lit(name).alias("table_name"), F.inline(columns)))
    if not values:
        raise ValueError("no table has a text column")
    checkpoint_root(next(iter(tables.values())).sparkSession)
    column = ["table_name", "column_name"]
    shapes = union_all(values).where("value IS NOT NULL").groupBy(*column, _shape(F.col("value")).alias("shape"))
    shapes = shapes.agg(F.count(F.lit(1)).alias("row_count"), F.min("value").alias("example")).checkpoint()
    kinds = [(F.length(F.regexp_replace("shape", F.lit(others), F.lit(""))) * F.col("row_count")).alias(kind) for kind, others in KINDS.items()]
    totals = shapes.groupBy(*column).agg(F.sum("row_count").alias("total"))  # a row for each column
    level = shapes.select("*", *kinds).join(F.broadcast(totals), column).withColumn("below", F.lit(None).cast("bigint"))

    levels = []
    for number in range(len(COSTS)):
        above = F.regexp_replace("shape", *map(F.lit, MERGES[number])) if number < len(MERGES) else F.lit(None).cast("string")
        level = level.withColumn("own", _own_cost(number)).withColumn("above", above)
        # Where both cost the same, the broader format is taken.
        level = level.withColumn("taken", F.col("below").isNull() | (F.col("own") <= F.col("below"))).checkpoint()
        levels.append(level)
        level = level.groupBy(*column, "total", F.col("above").alias("shape")).agg(
            *[F.sum(c).alias(c) for c in ("row_count", *KINDS)], F.min("example").alias("example"), F.sum(F.least("own", "below")).alias("below")
        )

    chosen, undecided = [], levels[-1]
    for number in reversed(range(len(COSTS))):
        chosen.append(undecided.where("taken").withColumn("level", F.lit(number)))
        if number:
            parents = undecided.where("NOT taken").select(*column, F.col("shape").alias("above"))
            undecided = levels[number - 1].join(parents, [*column, "above"], "left_semi")
    share = F.col("row_count") / F.col("total")
    return union_all(chosen).select(
        *column,
        _pattern(F.col("shape"), F.col("level")).alias("format"),
        "row_count",
        share.alias("row_share"),
        "example",
        (share >= least_share).alias("usual"),
    )


def format_rules(formats: DataFrame) -> DataFrame:
    """A rule for each column that its values have one of its usual formats, from the result of ``text_formats``.

    Gives table_name, column_name, rule_name, rule_sql, checked_rows,
    failing_rows, failing_share. Nulls don't fail and aren't counted. A column
    without usual formats, or where any text is usual, has no rule.
    """
    usual = F.array_sort(F.collect_list(F.when(F.col("usual"), F.col("format"))))  # few, as each has its least share
    rules = formats.groupBy("table_name", "column_name").agg(
        usual.alias("usual"), F.sum("row_count").alias("checked_rows"), F.sum(F.when(F.col("usual"), 0).otherwise(F.col("row_count"))).alias("failing_rows")
    )
    name = F.concat(F.lit("`"), F.replace("column_name", F.lit("`"), F.lit("``")), F.lit("`"))
    return rules.where((F.size("usual") > 0) & ~F.array_contains("usual", ANY_PATTERN)).select(
        "table_name",
        "column_name",
        F.lit("text_format").alias("rule_name"),
        F.concat(name, F.lit(r" RLIKE r'\A(?:"), F.array_join("usual", "|"), F.lit(r")\z'")).alias("rule_sql"),
        "checked_rows",
        "failing_rows",
        (F.col("failing_rows") / F.col("checked_rows")).alias("failing_share"),
    )
