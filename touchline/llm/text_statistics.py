"""Counting the words, symbols, lines and repetition of texts, in SQL functions only.

A text is counted within its row, by array functions. That takes up to a hundred times its size in memory, so
the few very long texts are turned into rows of words and lines instead, which can spill. Both ways are exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import pushdown_barrier, all_not_null, sum_or_zero
from touchline.session import materialise

LONG_TEXT_BYTES = 256 * 1024

_BLOCK_CHARACTERS = 50_000
_SPACE = r"\\x20\\x09-\\x0D"
_WORDS = f"regexp_extract_all(text, '[^{_SPACE}]+', 0)"
_LINES = rf"filter(split(text, '\n'), line -> line RLIKE '[^{_SPACE}]')"

# The counts that add up over the blocks of a text.
_ADDITIVE = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_capitals": r"regexp_count(text, '\\p{Lu}')",
}

# Sorting a text's three-word windows brings equal ones together. Each equal pair marks its six words.
_WINDOWS = "sort_array(arrays_zip(words, second, third, places))"
_REPEAT_WORDS = """
    size(array_distinct(flatten(transform(
        filter(places, at -> at > 0 AND windows[at].third = windows[at - 1].third
            AND windows[at].second = windows[at - 1].second AND windows[at].words = windows[at - 1].words),
        at -> concat(sequence(windows[at].places, windows[at].places + 2),
                     sequence(windows[at - 1].places, windows[at - 1].places + 2))))))"""

_COUNTS = {
    **_ADDITIVE,
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _REPEAT_WORDS,
}

STATISTICS = tuple(_COUNTS)


def compute_text_statistics(
    texts: DataFrame, long_text_bytes: int = LONG_TEXT_BYTES
) -> DataFrame:
    """Replace the non-null column `text` by its `STATISTICS`, which are computed now and kept.

    Words are parted by ASCII white space, and lines by line feeds. `word_chars` counts code points, `n_lines`
    the lines with a word, `n_dup_lines` those equal to an earlier one, and `n_repeat_words` the words in
    three-word windows that occur more than once.
    """
    carried = texts.drop("text").columns
    is_long = f"octet_length(text) > {long_text_bytes}"
    split = texts.selectExpr(
        *carried,
        f"if({is_long}, text, NULL) AS long_text",
        f"if({is_long}, '', text) AS text",
    )
    shifted = split.selectExpr(
        "*", f"{_WORDS} AS words", f"{_LINES} AS lines"
    ).selectExpr(
        "*",
        "slice(words, 2, size(words)) AS second",
        "slice(words, 3, size(words)) AS third",
        "sequence(0, greatest(size(words) - 1, 0)) AS places",
    )
    counts = pushdown_barrier(
        **{name: F.expr(count).cast("bigint") for name, count in _COUNTS.items()}
    )
    digest = F.sha2("long_text", 256).alias("digest")
    windowed = shifted.selectExpr("*", f"{_WINDOWS} AS windows")
    counted = materialise(windowed.select(*carried, "long_text", digest, counts))

    short = counted.where(F.isnull("digest")).select(*carried, *STATISTICS)
    long = counted.where(all_not_null("digest"))
    if long.isEmpty():
        return short
    distinct = long.groupBy("digest").agg(F.first("long_text").alias("text"))
    return short.union(
        long.select(*carried, "digest")
        .join(_compute_long_text_statistics(distinct), "digest")
        .drop("digest")
    )


def _compute_long_text_statistics(texts: DataFrame) -> DataFrame:
    """Return the `STATISTICS` of each `digest`'s `text`, from blocks that end between words or between lines."""

    def blocks(separators: str) -> DataFrame:
        block = f"(?s).{{1,{_BLOCK_CHARACTERS}}}+[^{separators}]*+"
        return texts.selectExpr(
            "digest",
            f"posexplode(regexp_extract_all(text, '{block}', 0)) AS (block, text)",
        )

    worded = blocks(_SPACE).selectExpr("*", f"{_WORDS} AS words")
    sums = worded.selectExpr(
        "digest", *(f"{count} AS {name}" for name, count in _ADDITIVE.items())
    )
    lines = (
        blocks(r"\n")
        .selectExpr("digest", f"explode({_LINES}) AS line")
        .groupBy("digest", "line")
        .count()
    )

    in_order = Window.partitionBy("digest").orderBy("block", "at")
    window = F.concat(
        "word",
        F.lit(" "),
        F.lead("word").over(in_order),
        F.lit(" "),
        F.lead("word", 2).over(in_order),
    )
    repeats = (
        worded.selectExpr("digest", "block", "posexplode(words) AS (at, word)")
        .select(
            "digest",
            F.row_number().over(in_order).alias("place"),
            window.alias("window"),
        )
        .withColumn(
            "occurrences",
            F.count("window").over(Window.partitionBy("digest", "window")),
        )
        .where("occurrences > 1")
        .selectExpr("digest", "explode(sequence(place, place + 2))")
        .distinct()
        .selectExpr("digest", "1 AS n_repeat_words")
    )
    line_sums = lines.selectExpr(
        "digest", "count AS n_lines", "count - 1 AS n_dup_lines"
    )
    parts = sums.unionByName(line_sums, allowMissingColumns=True).unionByName(
        repeats, allowMissingColumns=True
    )
    return materialise(
        parts.groupBy("digest").agg(
            *(sum_or_zero(name).alias(name) for name in STATISTICS)
        )
    )
