"""Finds personal data in texts and removes what reveals it, in DataFrame
expressions.

E-mail and IP addresses, card and phone numbers are found by pattern and
checked. The corpus then tells which words in the same texts give them away: a
word that occurs almost only with one such value says as much as the value itself.
With p from document counts, a word t reveals a value e to the degree
PMI(t, e) / IC(e) = log(p(t, e) / (p(t) p(e))) / -log p(e), which is 1 where t
never occurs without e."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenter.llm.scratch import written

KINDS = ("email", "ip", "card", "phone", "term")
#: The patterns, with possessive quantifiers and a look behind where a search
#: could otherwise begin anew at each character of a long run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

DIGITS = "regexp_replace(hit, '[^0-9]+', '')"
PART = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: For each kind: pattern, a cheap condition that texts with a match meet, and
#: the check that a match must pass.
SEARCHES = {
    "email": (EMAIL, "contains(text, '@')", "true"),
    "ip": (IP, r"text RLIKE '[0-9]\\.[0-9]'", rf"hit RLIKE '^{PART}(\\.{PART}){{3}}$'"),
    "card": (
        CARD,
        "text RLIKE '[0-9](?:[ -]?[0-9]){11}'",
        f"length({DIGITS}) BETWEEN 12 AND 19 AND aggregate(transform(split(reverse({DIGITS}), ''), (d, i) ->"
        " CASE WHEN i % 2 = 0 THEN int(d) WHEN int(d) > 4 THEN 2 * int(d) - 9 ELSE 2 * int(d) END),"
        " 0, (a, d) -> a + d) % 10 = 0",
    ),
    "phone": (PHONE, "contains(text, '+')", f"length({DIGITS}) BETWEEN 9 AND 15"),
}
#: Matches whose positions are added up at once.
CHUNK = 256
LETTERS, OTHERS = r"\p{L}+", r"[^\p{L}]+"


def matches(text: str, pattern: str, check: str = "true") -> str:
    """SQL for the matches of ``pattern`` in ``text`` that pass ``check`` (of
    ``hit``), left to right: an array of ``(start, end, hit)`` in code points.

    Positions add up from the pieces between the matches: first within chunks
    of them, then over the chunks, as each step copies what it has found."""
    quoted = "'" + pattern.replace("\\", "\\\\") + "'"
    span = "named_struct('start', a.at + length(p.gap), 'end', a.at + length(p.gap) + length(p.hit), 'hit', p.hit)"
    pieces = (
        f"zip_with(split({text}, {quoted}, -1), regexp_extract_all({text}, {quoted}, 0),"
        " (g, h) -> named_struct('gap', g, 'hit', h))"
    )
    chunk = (
        f"aggregate(slice(pieces, c * {CHUNK} + 1, {CHUNK}),"
        " named_struct('at', 0, 'found', cast(array() AS ARRAY<STRUCT<start: INT, end: INT, hit: STRING>>)),"
        " (a, p) -> named_struct('at', a.at + length(p.gap) + coalesce(length(p.hit), 0),"
        f" 'found', CASE WHEN p.hit IS NOT NULL AND ({check.replace('hit', 'p.hit')})"
        f" THEN concat(a.found, array({span})) ELSE a.found END))"
    )
    chunks = f"transform(sequence(0, (size(pieces) - 1) DIV {CHUNK}), c -> {chunk})"
    starts = "aggregate(chunks, array(0), (s, c) -> concat(s, array(element_at(s, -1) + c.at)))"
    moved = "transform(c.found, m -> named_struct('start', m.start + s, 'end', m.end + s, 'hit', m.hit))"
    whole = f"flatten(zip_with(chunks, slice({starts}, 1, size(chunks)), (c, s) -> {moved}))"
    # An array of one element gives its value a name, so that it is computed once.
    return f"transform(transform(array({pieces}), pieces -> {chunks}), chunks -> {whole})[0]"


def base_spans() -> Column:
    """Personal data of the column ``text`` by pattern: an array of ``(start,
    rank, end, hit)`` in order of start, then kind. ``rank`` is the position
    in :data:`KINDS`."""
    found = [
        f"CASE WHEN {there} THEN transform({matches('text', pattern, check)},"
        f" m -> named_struct('start', m.start, 'rank', {rank}, 'end', m.end, 'hit', m.hit)) ELSE array() END"
        for rank, (pattern, there, check) in enumerate(SEARCHES.values())
    ]
    return F.expr(f"sort_array(concat({', '.join(found)}))")


def distinct_words(text: str) -> Column:
    """The words of a text column in lower case, each once. Words are cut out
    first, as lower case can add marks that are no letters."""
    return F.array_distinct(F.transform(F.array_distinct(F.split(text, OTHERS)), F.lower))


def word_positions(texts: DataFrame) -> DataFrame:
    """``(row, term, start, end)`` for each word of ``texts (row, text)``."""
    gaps = F.transform(F.split("text", LETTERS, -1), F.length)
    words = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    parts = texts.select("row", F.posexplode(F.arrays_zip(gaps.alias("gap"), words.alias("hit"))).alias("at", "part"))
    so_far = Window.partitionBy("row").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("part.gap") + F.coalesce(F.length("part.hit"), F.lit(0))).over(so_far).cast("int")
    ends = parts.select("row", F.col("part.hit").alias("hit"), end.alias("end")).where("hit IS NOT NULL")
    return ends.select("row", F.lower("hit").alias("term"), (F.col("end") - F.length("hit")).alias("start"), "end")


def find(texts: DataFrame, support: int = 3, disclosure: float = 0.9) -> DataFrame:
    """``(id, base, spans)`` for every row of ``texts (id, text)``.

    ``base`` is as :func:`base_spans` gives it; ``spans`` adds, as rank 4,
    every occurrence of the words that are in at least ``support`` texts with
    one of the text's values and reveal it to the degree ``disclosure``. Words
    inside a value are left out. Null and empty texts have no spans; repeated
    rows count as texts of their own and each keep a row."""
    texts = texts.select("id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.withColumn("base", base_spans()).withColumn("text", F.when(F.size("base") > 0, F.col("text")))
    found = written(found.select("id", "base", "text", F.uuid().alias("row")), "personal-data")
    total = F.lit(float(max(2, found.count())))

    # Values in fewer texts than support have no word to look for.
    holds = found.select("row", F.explode(F.array_distinct(F.transform("base", lambda b: b["hit"]))).alias("entity"))
    entities = holds.groupBy("entity").agg(F.count("*").alias("with_entity"))
    holds = holds.join(entities.where((F.col("with_entity") >= support) & (F.col("with_entity") < total)), "entity")
    words = texts.select(F.explode(distinct_words("text")).alias("term")).where("term <> ''")
    words = words.groupBy("term").agg(F.count("*").alias("with_term")).where(F.col("with_term") >= support)

    def possible(with_entity: str) -> Column:
        """Whether a word could reveal a value if it were in as many of the
        value's texts as the two counts allow."""
        return F.log(total / F.greatest("with_term", with_entity)) >= disclosure * F.log(total / F.col(with_entity)) - 1e-9

    # The most frequent value of a text lets the most words pass.
    most = holds.groupBy("row").agg(F.max("with_entity").alias("most"))
    near = found.join(most, "row").select("row", "most", F.explode(distinct_words("text")).alias("term"))
    near = near.join(words, "term").where(possible("most")).join(holds, "row").where(possible("with_entity"))
    near = written(near.select("row", "entity", "term", "with_entity", "with_term"), "personal-data-words")
    telling = near.groupBy("entity", "term", "with_entity", "with_term").agg(F.count("*").alias("both")).where(F.col("both") >= support)
    mutual = F.log(total * F.col("both") / (F.col("with_term") * F.col("with_entity")))
    telling = telling.where(mutual >= disclosure * F.log(total / F.col("with_entity"))).select("entity", "term")
    telling = near.join(telling, ["entity", "term"]).select("row", "term").distinct()

    placed = word_positions(found.join(telling.select("row").distinct(), "row")).join(telling, ["row", "term"])
    terms = placed.groupBy("row").agg(F.collect_list(F.struct("start", F.lit(4).alias("rank"), "end", F.col("term").alias("hit"))).alias("terms"))
    outside = F.expr("filter(terms, t -> NOT exists(base, b -> b.start < t.end AND t.start < b.end))")
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", outside)))
    return found.join(terms, "row", "left").select("id", "base", spans.alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = ", ".join(f"'{kind}'" for kind in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({kinds})[s.rank], s.start, s.end)), ',')")


def sanitised(text: str, spans: str) -> Column:
    """The text with each value generalised to its kind, as ``<email>``, and
    each revealing word removed. Spans that overlap count as one, of the first
    one's kind."""
    kinds = ", ".join(f"'<{kind}>'" if kind != "term" else "''" for kind in KINDS)
    return F.expr(
        f"CASE WHEN size({spans}) > 0 THEN aggregate({spans}, named_struct('at', 0, 'done', ''),"
        f" (a, s) -> CASE WHEN s.start < a.at THEN named_struct('at', greatest(a.at, s.end), 'done', a.done)"
        f" ELSE named_struct('at', s.end, 'done', concat(a.done, substring({text}, a.at + 1, s.start - a.at),"
        f" array({kinds})[s.rank])) END, a -> concat(a.done, substring({text}, a.at + 1))) ELSE {text} END"
    )
