"""Secrets in whole texts: known patterns, and strings that pass for random.

Besides assignments, access keys and long hexadecimal strings, the scan tests
every long run of key characters that has both letters and digits. Its alphabet
is inferred from the kinds of characters it has, and three tests compare it with
uniform draws from that alphabet: a chi-squared test of the character counts, a runs test of
the alphabet's two halves, and the correlation of neighbouring characters. The
combined p-values go through false-discovery control within bands of length,
as longer strings give the tests more power. A discovery is a string that is
not random; the strings that remain are reported as ``random``. So at most the
chosen share of the discarded strings is expected to be keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.plans.workspace import materialize

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KEY_RUN = r"[A-Za-z0-9+/_-]{20,}"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HEX_DIGITS = "0123456789abcdef"
BASE32_DIGITS = UPPER + "234567"
CHARACTER_KINDS = {"[0-9]": "0123456789", "[A-Z]": UPPER, "[a-z]": UPPER.lower(), "[+/]": "+/"}
KINDS = ("assign", "access", "hex", "random")
MARK, STAND_IN = "\u0001", "\u0003"  # neither can be part of a match
STEPS_PER_DECADE, LAST_STEP = 20, 400
BLOCK = 1000  # characters


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each entry, the sum or maximum of all entries up to it; none may be negative.

    Each pass doubles how many entries every place covers, so an array takes a
    logarithmic number of passes.
    """

    def widen(covered: Column, level: Column) -> Column:
        moved = F.concat(F.array_repeat(F.lit(0), F.pow(F.lit(2), level).cast("int")), covered)
        return F.zip_with(covered, F.slice(moved, 1, F.size(covered)), combine)

    levels = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))
    return F.aggregate(levels, values, widen)


def _matches(text: Column, pattern: str) -> Column:
    """``start`` and ``piece`` of each match, leftmost first, in code points."""
    parts = F.split(F.regexp_replace(F.translate(text, MARK, STAND_IN), pattern, f"{MARK}$0{MARK}"), MARK)
    none = F.array().cast("array<struct<start:int,piece:string>>")

    def placed(parts: Column) -> Column:
        ends = _running(F.transform(parts, F.length), lambda a, b: a + b)
        pieces = F.zip_with(parts, ends, lambda part, end: F.struct((end - F.length(part)).alias("start"), part.alias("piece")))
        return F.when(F.size(parts) > 1, F.filter(pieces, lambda _, i: i % 2 == 1)).otherwise(none)

    return _bind(parts, placed)


def _span(kind: str, match: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(KINDS.index(kind)).alias("place"),
        F.lit(kind).alias("kind"),
        (match["start"] + F.length(match["piece"])).alias("end"),
    )


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value is above ``z``, by a closed approximation of erfc."""
    x = F.greatest(F.abs(z), F.lit(1e-6)) / math.sqrt(2)
    tail = 0.5 * (1 - F.exp(-1.98 * x)) * F.exp(-x * x) / (1.135 * math.sqrt(math.pi) * x)
    return F.greatest(F.when(z >= 0, tail).otherwise(1 - tail), F.lit(1e-300))


def _occurrences(text: Column, part: str | Column, width: int = 1) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(part) if isinstance(part, str) else part, F.lit("")))) / width


def _encoded(match: Column) -> Column:
    """A key run's span, its characters in their inferred alphabet, and that alphabet.

    Hexadecimal and base32 digits are recognised in either case. Any other
    alphabet is made of the kinds of characters that the run has.
    """
    run = F.translate(match["piece"], "-_", "+/")
    is_hex = match["piece"].rlike("^([0-9a-f]+|[0-9A-F]+)$")
    present = F.concat(*[F.when(run.rlike(kind), members).otherwise("") for kind, members in CHARACTER_KINDS.items()])
    digits = (
        F.when(is_hex, HEX_DIGITS)
        .when(run.rlike("^[A-Z2-7]+$"), BASE32_DIGITS)
        .when(run.rlike("^[a-z2-7]+$"), BASE32_DIGITS.lower())
        .otherwise(present)
    )
    return F.struct(_span("random", match).alias("span"), F.when(is_hex, F.lower(run)).otherwise(run).alias("run"), digits.alias("digits"))


def _battery(key: Column) -> Column:
    """How far ``key`` is from uniform draws by each test, as standard normal values."""
    run, digits = key["run"], key["digits"]
    k, n = F.length(digits).cast("double"), F.length(run).cast("double")
    characters = F.filter(F.split(run, ""), lambda c: c != "")
    squares = F.aggregate(
        F.array_distinct(characters), F.lit(0.0), lambda total, c: total + F.pow(_occurrences(run, c), F.lit(2.0))
    )
    # the cube root of a chi-squared value over its degrees of freedom is nearly normal
    spread = 2 / (9 * (k - 1))
    uniform = (F.cbrt(F.greatest(squares * k / n - n, F.lit(0.0)) / (k - 1)) - (1 - spread)) / F.sqrt(spread)

    half = (F.length(digits) / 2).cast("int")
    halves = F.call_function("translate", run, digits, F.concat(F.repeat(F.lit("0"), half), F.repeat(F.lit("1"), half)))
    places = F.transform(characters, lambda c: F.instr(digits, c) - (k + 1) / 2)
    products = F.zip_with(places, F.slice(places, 2, F.length(run)), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
    serial = F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / ((k * k - 1) / 12 * F.sqrt(n - 1))
    return F.struct(
        key["span"].alias("span"),
        F.floor(F.log2(n)).cast("int").alias("band"),
        n.alias("n"),
        uniform.alias("uniform"),
        halves.alias("halves"),
        serial.alias("serial"),
    )


def _doubts(test: Column) -> Column:
    """The tests' p-values, combined as the sum of their negative logarithms."""
    runs = 1 + _occurrences(test["halves"], "01", 2) + _occurrences(test["halves"], "10", 2)
    ordered = F.abs(runs - (test["n"] + 1) / 2) / (F.sqrt(test["n"] - 1) / 2)
    both_sides = lambda z: -F.ln(F.least(F.lit(1.0), 2 * _upper_tail(z)))
    doubt = -F.ln(_upper_tail(test["uniform"])) + both_sides(ordered) + both_sides(F.abs(test["serial"]))
    return F.struct(test["span"].alias("span"), test["band"].alias("band"), doubt.alias("doubt"))


def _step(test: Column) -> Column:
    """A key run's span with its band of length and the step of its combined p-value."""
    doubt = test["doubt"]
    decades = (doubt - F.ln(1 + doubt + doubt * doubt / 2)) / math.log(10)
    step = F.least(F.floor(decades * STEPS_PER_DECADE), F.lit(LAST_STEP)).cast("int")
    return F.struct(test["span"].alias("span"), test["band"].alias("band"), step.alias("step"))


def random_tests(matches: Column) -> Column:
    """``span, band, step`` of each key run; a higher step means a smaller p-value."""
    for part in (_encoded, _battery, _doubts, _step):
        matches = F.transform(matches, part)
    return matches


def _rejected_from(tests: DataFrame, rate: float) -> dict[int, int]:
    """For each band of length, the first step of p-values that counts as not random.

    The result has one entry for each power of two that a length reaches.
    """
    counts = tests.groupBy("band", "step").count()
    at_least = F.sum("count").over(Window.partitionBy("band").orderBy(F.desc("step")))
    total = F.sum("count").over(Window.partitionBy("band"))
    bound = F.pow(F.lit(10.0), -F.col("step") / STEPS_PER_DECADE)
    held = counts.select("band", "step", (bound <= rate * at_least / total).alias("holds")).where("holds")
    return {row["band"]: row["first"] for row in held.groupBy("band").agg(F.min("step").alias("first")).collect()}


def _scanned(docs: DataFrame, row: Column, text: Column, rate: float) -> DataFrame:
    """``row`` of every document with the ``spans`` of its text."""
    texts = docs.select(row.alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    text, value = F.col("text"), F.regexp_extract
    assigned = F.filter(_matches(text, ASSIGN), lambda m: F.length(value(m["piece"], ASSIGN, 2)) >= 6)
    mixed = F.filter(_matches(text, KEY_RUN), lambda m: m["piece"].rlike("[0-9]") & m["piece"].rlike("[A-Za-z]"))
    found = texts.select(
        "row",
        F.concat(
            F.transform(assigned, lambda m: _span("assign", m)),
            F.transform(_matches(text, ACCESS), lambda m: _span("access", m)),
            F.transform(_matches(text, HEX), lambda m: _span("hex", m)),
        ).alias("known"),
        random_tests(mixed).alias("tests"),
    )
    found = materialize(found, "secrets")
    first = _rejected_from(found.select(F.inline("tests")), rate)
    limits = F.create_map(*[F.lit(x) for pair in (first or {0: LAST_STEP + 1}).items() for x in pair])
    random = F.filter("tests", lambda t: t["step"] < F.coalesce(limits[t["band"]], F.lit(LAST_STEP + 1)))
    return found.select("row", F.array_sort(F.concat("known", F.transform(random, lambda t: t["span"]))).alias("spans"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.05) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``: the secrets of its text, by start.

    A span has ``start``, ``end`` (exclusive, in code points), ``kind`` and
    ``place``, the kind's rank among spans that start together. ``random``
    spans may overlap others. A null text has no spans. Repeated rows and null
    ids are kept; other columns are ignored.
    """
    return _scanned(docs, F.col(id_col), F.col(text_col), rate).withColumnRenamed("row", "doc_id")


def redact_secrets(docs: DataFrame, text_col: str = "text", rate: float = 0.05) -> DataFrame:
    """``docs`` with every secret that :func:`scan_secrets` finds replaced by ``[SECRET]``; no row is dropped."""
    found = _scanned(docs, F.struct("*"), F.col(text_col), rate)
    columns = [redact(F.col("row")[c], F.col("spans")).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return found.select(*columns)


def listed_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, stand_in: str = "[SECRET]") -> Column:
    """``text`` with each stretch that spans cover replaced by ``stand_in``."""

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start - first * BLOCK + 1, end - start)

    def masked(blocks: Column) -> Column:
        covered = F.concat(F.array(F.lit(0)), _running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b)))
        parts = F.zip_with(
            spans,
            F.slice(covered, 1, F.size(spans)),
            lambda s, at: F.when(s["start"] >= at, F.concat(cut(blocks, at, s["start"]), F.lit(stand_in))).otherwise(""),
        )
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), cut(blocks, last, F.length(text)))

    # blocks keep a cut from counting the characters of the whole text before it
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _bind(blocks, masked)).otherwise(text)
