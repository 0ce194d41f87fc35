"""Linking of tool calls with their results, in an order that can be replayed.

Calls and results are joined on their identifier. A call may name another one
that it waits for; its position is the number of calls that must come before
it. Positions follow from pointer doubling: each round doubles how far back
every call looks, so the longest chain takes a logarithmic number of joins.
Identifiers may be missing or shared: every different call and result stays.
Arguments are checked against the schema of their tool, and each linked call
becomes one line of canonical JSON: sorted keys, no white space, equal numbers
written alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.plans.workspace import materialize


def call_positions(calls: DataFrame) -> DataFrame:
    """``call_id, position`` for each identifier of ``calls (call_id, after)``, none of them null.

    ``after`` names the call waited for, or is null or unknown. Calls that wait
    for each other in a circle, or for a call of one, have a null position. An
    identifier whose calls wait for different ones has the last of their
    positions; the search takes one more round for each such identifier that a
    chain passes.
    """
    known = calls.select(F.col("call_id").alias("known")).distinct()
    waits = calls.select("call_id", "after").distinct().join(known, F.col("after") == F.col("known"), "left")
    waits = materialize(waits.select("call_id", F.col("known").alias("up")), "call-waits")
    ways = waits.groupBy("call_id").agg(F.count("up").alias("ways"), F.min("up").alias("up"))
    onward = F.when(F.col("ways") == 1, F.col("up"))
    steps = ways.select(
        "call_id", onward.alias("up"), F.coalesce(onward, "call_id").alias("end"), (F.col("ways") == 1).cast("long").alias("position"), "ways"
    )
    steps = materialize(steps, "call-steps")
    forks = steps.where("ways > 1").select(F.col("call_id").alias("fork"))
    reach, total = 1, steps.count()
    while reach <= total and not steps.where("up is not null").isEmpty():
        above = steps.select(
            F.col("call_id").alias("of"), F.col("up").alias("next"), F.col("end").alias("last"), F.col("position").alias("more")
        )
        steps = materialize(
            steps.join(above, F.col("up") == F.col("of"), "left").select(
                "call_id",
                F.col("next").alias("up"),
                F.coalesce("last", "end").alias("end"),
                (F.col("position") + F.coalesce("more", F.lit(0))).alias("position"),
            ),
            "call-steps",
        )
        reach *= 2
    placed = steps.select("call_id", "end", F.when(F.col("up").isNull(), F.col("position")).alias("position"))
    if forks.isEmpty():
        return placed.select("call_id", "position")
    return _past_forks(placed, forks, waits)


def _past_forks(placed: DataFrame, forks: DataFrame, waits: DataFrame) -> DataFrame:
    """``call_id, position`` for ``placed (call_id, end, position)``, whose positions count from ``end``.

    An ``end`` among ``forks`` waits for several others, by ``waits``. It gets
    its place once all of them have theirs.
    """
    ends = placed.join(forks, F.col("end") == F.col("fork"), "left").select(F.col("call_id").alias("of"), "position", F.col("fork").alias("next"))
    ways = materialize(waits.join(forks, F.col("call_id") == F.col("fork"), "left_semi").join(ends, F.col("up") == F.col("of")), "call-forks")
    places, before = None, 0
    while True:
        found = ways.withColumn("start", F.when(F.col("next").isNull(), 0).cast("long"))
        if places is not None:
            found = ways.join(places, F.col("next") == F.col("placed"), "left").withColumn(
                "start", F.when(F.col("next").isNull(), 0).otherwise(F.col("place"))
            )
        place = F.col("position") + 1 + F.col("start")
        found = found.groupBy(F.col("call_id").alias("placed")).agg(F.max(place).alias("place"), F.every(place.isNotNull()).alias("ready"))
        places = materialize(found.where("ready").drop("ready"), "call-places")
        after = places.count()
        if after == before:
            break
        before = after
    ends = ends.join(places, F.col("next") == F.col("placed"), "left")
    start = F.when(F.col("next").isNull(), 0).otherwise(F.col("place"))
    return ends.select(F.col("of").alias("call_id"), (F.col("position") + start).alias("position"))


# Strings, digits and marks up to the next number with a fraction or an exponent, or that number.
_JSON_PART = r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9\-]++|-?[0-9]++(?![.eE]))++|-?[0-9][0-9.eE+\-]*+'
_FRACTION = r"\A-?[0-9]++[.eE][0-9.eE+\-]*\z"
# Doubles hold every whole number up to here.
_WHOLE_LIMIT = 2**53


def canonical_numbers(json: Column) -> Column:
    """JSON text in which equal numbers read alike: ``1``, ``1.0`` and ``10e-1`` are all ``1``.

    Numbers of more than 15 digits stay as they are unless they have an exponent.
    """

    def rewrite(part: Column) -> Column:
        number = part.try_cast("double")
        whole = (number == F.floor(number)) & (F.abs(number) <= _WHOLE_LIMIT)
        plain = F.when(whole, F.floor(number).cast("string")).otherwise(number.cast("string"))
        exact = (F.length(part) > 17) & ~part.rlike("[eE]")
        return F.when(part.rlike(_FRACTION), F.when(exact, part).otherwise(plain)).otherwise(part)

    return F.array_join(F.transform(F.regexp_extract_all(json, F.lit(_JSON_PART), F.lit(0)), rewrite), "")


def _json_kind(value: Column) -> Column:
    """JSON's name for the type of a variant; a number without a fraction is an integer, however it is written."""
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    return (
        F.when(kind == "BIGINT", "integer")
        .when(kind.rlike(r"^DECIMAL\(\d+,0\)"), "integer")
        .when(kind.isin("DOUBLE", "FLOAT") & (number == F.floor(number)), "integer")
        .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind == "VOID", "null")
        .otherwise(F.lower(kind))
    )


def argument_problems(arguments: Column, fields: Column) -> Column:
    """What is wrong with ``arguments`` (JSON text) by ``fields``: an array of ``field, kind, required``; null if unknown."""
    given = F.map_entries(F.from_json(arguments, "map<string,variant>"))
    names, kinds = F.transform(given, lambda e: e["key"]), F.transform(given, lambda e: _json_kind(e["value"]))
    missing = F.transform(
        F.filter(fields, lambda f: f["required"] & ~F.array_contains(names, f["field"])), lambda f: F.concat(F.lit("missing "), f["field"])
    )
    unknown = F.transform(
        F.array_except(names, F.transform(fields, lambda f: f["field"])), lambda name: F.concat(F.lit("unknown "), name)
    )

    def fits(field: Column) -> Column:
        kind = F.element_at(kinds, F.array_position(names, field["field"]).cast("int"))
        return (kind == field["kind"]) | ((kind == "integer") & (field["kind"] == "number"))

    present = F.filter(fields, lambda f: F.array_contains(names, f["field"]))
    wrong = F.transform(F.filter(present, lambda f: ~fits(f)), lambda f: F.concat(f["field"], F.lit(" is not "), f["kind"]))
    return (
        F.when(fields.isNull(), F.array(F.lit("no such tool")))
        .when(F.try_parse_json(arguments).isNull() | given.isNull(), F.array(F.lit("arguments are not a JSON object")))
        .otherwise(F.array_sort(F.concat(missing, unknown, wrong)))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """``call_id, position, name, valid, problems, n_calls, n_results, message`` for every call and every result left over.

    ``calls`` has ``call_id, name, arguments, after``; ``results`` has
    ``call_id, content``; ``schemas`` has ``name, field, kind, required``, with
    a null field for a tool without arguments. Other columns are ignored.

    Only equal rows are folded. Each different call has a row with ``n_calls``,
    how often it is listed, and ``n_results``, how many results its identifier
    has; its message holds the smallest of them. Every other result has a row
    without a name, with ``n_results`` saying how often it is listed. Rows
    without an identifier are never linked. Different calls that share an
    identifier have the same result and a problem each, as do calls without a
    result and results without a call. ``valid`` means no problems.
    """
    asked = materialize(calls.groupBy("call_id", "name", "arguments", "after").agg(F.count("*").alias("n_calls")), "calls")
    given = materialize(results.groupBy(F.col("call_id").alias("result_id"), "content").agg(F.count("*").alias("n_listed")), "results")
    tools = schemas.groupBy(F.col("name").alias("tool")).agg(
        F.array_sort(F.collect_list(F.when(F.col("field").isNotNull(), F.struct("field", "kind", "required")))).alias("fields")
    )
    named = asked.where("call_id is not null")
    positions = call_positions(named.select("call_id", "after")).select(F.col("call_id").alias("before"), F.col("position").alias("place"))
    sharing = named.groupBy(F.col("call_id").alias("id")).agg(F.count("*").alias("n_different"))
    answers = given.groupBy("result_id").agg(F.min("content").alias("result"), F.sum("n_listed").alias("n_results"))
    known = materialize(sharing.join(answers, F.col("id") == F.col("result_id"), "left").drop("result_id"), "call-results")

    none = F.array().cast("array<string>")
    position = F.when(F.col("before").isNull(), 0).otherwise(F.col("place") + 1).cast("long")
    problems = F.concat(
        argument_problems(F.col("arguments"), F.col("fields")),
        F.when(F.col("n_results").isNull(), F.array(F.lit("no result"))).otherwise(none),
        F.when(F.col("call_id").isNull(), F.array(F.lit("no identifier"))).otherwise(none),
        F.when(position.isNull(), F.array(F.lit("waits in a circle"))).otherwise(none),
        F.when(F.col("n_different") > 1, F.array(F.lit("shares its identifier"))).otherwise(none),
    )
    linked = (
        asked.join(known, F.col("call_id") == F.col("id"), "left")
        .join(positions, F.col("after") == F.col("before"), "left")
        .join(tools, F.col("name") == F.col("tool"), "left")
        .select("call_id", position.alias("position"), "name", "arguments", "result", problems.alias("problems"), "n_calls", "n_results")
    )
    left_over = given.join(known, F.col("result_id") == F.col("id"), "left").where("id is null or not content <=> result")
    left_over = left_over.select(
        F.col("result_id").alias("call_id"),
        F.lit(None).cast("long").alias("position"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("arguments"),
        F.col("content").alias("result"),
        F.when(F.col("id").isNotNull(), F.array(F.lit("further result")))
        .when(F.col("result_id").isNull(), F.array(F.lit("no call"), F.lit("no identifier")))
        .otherwise(F.array(F.lit("no call")))
        .alias("problems"),
        F.lit(0).cast("long").alias("n_calls"),
        F.col("n_listed").alias("n_results"),
    )
    message = F.struct(F.try_parse_json("arguments").alias("arguments"), "call_id", "name", "result")
    return left_over.unionByName(linked).select(
        "call_id",
        "position",
        "name",
        (F.size("problems") == 0).alias("valid"),
        "problems",
        "n_calls",
        F.coalesce("n_results", F.lit(0)).alias("n_results"),
        canonical_numbers(F.to_json(message)).alias("message"),
    )
