"""Text quality rules as a short-circuit cascade, in DataFrame expressions.

Each rule rejects a text on its own, so their order changes the work and not
the verdict. The cascade runs every rule over a sample, then puts first those
that reject most texts for their cost: most bad texts never reach the costly
rules."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, which ends words.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Times that each rule runs over the sample; the fastest counts.
RUNS = 3


@dataclass(frozen=True)
class Rule:
    """Rejects a text where ``rejects``, an SQL condition over the text and
    its measures, is true."""

    name: str
    rejects: str


#: Thresholds leave room for ordinary prose of any language.
RULES = (
    Rule("symbols", "n_symbols > 0.3 * n_words"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("capitals", r"2 * length(regexp_replace(text, '[^\\p{Lu}]+', '')) > word_chars"),
    Rule("letters", r"2 * length(regexp_replace(text, '[^\\p{L}]+', '')) < word_chars"),
    Rule("few_distinct_words", "10 * size(array_distinct(words)) < least(n_words, 1000)"),
)


def measured(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``texts`` with the columns ``text`` (null becomes empty), ``words``,
    and the measures n_words, word_chars, n_symbols, n_lines, n_dup_lines and
    n_repeat_words.

    ``n_lines`` counts lines with a word, ``n_dup_lines`` those equal to an
    earlier one; ``n_repeat_words`` the words in three-word windows that occur
    at least twice in the text."""
    frame = texts.withColumn("text", F.coalesce(F.col(text_col), F.lit("")))
    frame = frame.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    frame = frame.withColumn("_lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    frame = frame.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.expr(
                "CASE WHEN size(words) > 2 THEN transform(sequence(0, size(words) - 3),"
                " i -> xxhash64(words[i], words[i + 1], words[i + 2])) ELSE array() END"
            ),
        }
    )
    # Only texts with an equal pair of _windows need their positions.
    frame = frame.withColumn(
        "_ranked",
        F.expr(
            "CASE WHEN size(array_distinct(_windows)) < size(_windows)"
            " THEN sort_array(transform(_windows, (h, i) -> struct(h AS h, i AS i))) END"
        ),
    )
    frame = frame.withColumn(
        "_repeated",
        F.expr(
            "sort_array(transform(filter(_ranked, (w, i) -> (i > 0 AND _ranked[i - 1].h = w.h)"
            " OR (i < size(_ranked) - 1 AND _ranked[i + 1].h = w.h)), w -> w.i))"
        ),
    )
    covered = (
        "coalesce(aggregate(transform(_repeated, (p, i) -> CASE WHEN i < size(_repeated) - 1"
        " THEN least(3, _repeated[i + 1] - p) ELSE 3 END), 0L, (a, n) -> a + n), 0L)"
    )
    return frame.withColumn("n_repeat_words", F.expr(covered)).drop("_lines", "_windows", "_ranked", "_repeated")


def cascade(texts: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", sample_rows: int = 2000) -> list[Rule]:
    """``rules`` ordered by texts rejected per second on a sample of about
    ``sample_rows`` texts. Rules that reject nothing there come last."""
    rows = texts.count()
    if not rows:
        return list(rules)
    # All tasks draw the sample; then it is brought together.
    sample = texts.select(text_col).sample(min(1.0, sample_rows / rows), seed=11).repartition(2).persist()
    try:
        sample.count()

        def timed(condition: str) -> tuple[int, float]:
            """Texts rejected, and the least time of some runs. Spark drops
            the measures that a condition does not use, so each rule pays for
            its own."""
            found, seconds = measured(sample, text_col).where(condition), []
            for _ in range(RUNS):
                began = time.perf_counter()
                rejected = found.count()
                seconds.append(time.perf_counter() - began)
            return rejected, min(seconds)

        idle = timed(f"isnull({text_col})")[1]
        worth = {}
        for rule in rules:
            rejected, seconds = timed(rule.rejects)
            worth[rule] = rejected / max(seconds - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule])


def passes(rules: list[Rule]) -> Column:
    """False for a text that some rule rejects; later rules are not run."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(F.expr(rule.rejects), False)
    return verdict.otherwise(True)
