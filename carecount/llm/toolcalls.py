"""Link tool calls to their results and write both as canonical JSON.

A conversation may use an identifier again, so the uses of each identifier are
numbered, and a hash join on identifier and use gives each call its result. A call
may need the results of earlier calls; its level is the length of the longest such
chain. Repeated joins halve the chains, and ordering a conversation by level puts
every call after those it needs. Arguments are checked against the tool's parameters.
Only rows with the same conversation and identifier are brought together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecount.llm.shared import saved

CALL = ["conv_id", "call_id"]


def _bypassed(links: DataFrame, most: int) -> DataFrame:
    """``links`` in which calls with at most one open link are passed by.

    A link to such a call becomes a link to what that call needs, and a floor for the
    level. There are never more links than before, and a chain loses half its length.
    """
    is_open = F.col("needed_id").isNotNull()
    calls = links.groupBy(*CALL).agg(
        F.count("needed_id").alias("open"),
        F.max(F.when(~is_open, F.col("steps"))).alias("floor"),
        F.max(F.when(is_open, F.struct("needed_id", "steps"))).alias("next"),
    )
    passable = calls.where("open <= 1").select("conv_id", F.col("call_id").alias("needed_id"), "floor", "next")
    nothing = F.lit(None).cast(links.schema["needed_id"].dataType)

    def link(to: Column, steps: Column, moved: bool) -> Column:
        endless = steps >= most
        return F.struct(F.when(~endless, to).alias("needed_id"), F.least(steps, F.lit(most)).alias("steps"), F.lit(moved).alias("moved"))

    steps = F.col("steps")
    onward = F.when(F.col("next").isNotNull(), link(F.col("next.needed_id"), steps + F.col("next.steps"), True))
    instead = F.when(F.col("floor").isNull(), F.array(link(F.col("needed_id"), steps, False))).otherwise(
        F.array_compact(F.array(link(nothing, steps + F.col("floor"), True), onward))
    )
    taken = links.where(is_open).join(passable, ["conv_id", "needed_id"], "left").select(*CALL, F.inline(instead))
    floors = links.where(~is_open).select(*CALL, "needed_id", "steps", F.lit(False).alias("moved"))
    return taken.unionByName(floors).groupBy(*CALL, "needed_id").agg(F.max("steps").alias("steps"), F.max("moved").alias("moved"))


def call_levels(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` of every call; null for calls on a cycle or behind one.

    ``needs`` has ``conv_id, call_id, needed_id``. Needs that name no call of the
    conversation count for nothing. A link says that a call lies ``steps`` levels above
    the one it needs, or above 0. A path with as many steps as a conversation has
    calls met one of them twice. Chains and trees take a logarithmic number of rounds;
    where calls need several calls that need several themselves, a round settles at least one level.
    """
    known = calls.select(*CALL).distinct()
    edges = needs.select(*CALL, "needed_id").distinct().join(known.withColumnRenamed("call_id", "needed_id"), ["conv_id", "needed_id"])
    floors = known.select(*CALL, F.lit(None).cast(known.schema["call_id"].dataType).alias("needed_id"), F.lit(0).alias("steps"))
    links = saved(floors.unionByName(edges.select(*CALL, "needed_id", F.lit(1).alias("steps"))), "call-links")
    most = links.where("needed_id is null").groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    moving = not links.where("needed_id is not null").isEmpty()
    while moving:
        links = saved(_bypassed(links, most), "call-links")
        left = links.agg(F.count("needed_id").alias("open"), F.max("moved").alias("moved")).first()
        moving = left.open > 0 and left.moved
    level = F.when((F.count("needed_id") == 0) & (F.max("steps") < most), F.max("steps"))
    return links.groupBy(*CALL).agg(level.alias("level"))


def argument_errors(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``conv_id, call_id, errors`` of the calls whose arguments don't fit their tool.

    ``parameters`` has ``name, parameter, type, required`` with types as Spark
    names them, such as STRING, BIGINT or BOOLEAN. DOUBLE takes every number, and an
    optional parameter may be null.
    """
    given = calls.sparkSession.sql(
        """SELECT conv_id, call_id, name, e.key AS parameter, schema_of_variant(e.value) AS given
           FROM {calls}, LATERAL variant_explode(arguments) AS e""",
        calls=calls.where("arguments is not null"),
    )
    wanted = calls.select(*CALL, "name").join(parameters, "name")
    both = given.join(wanted, [*CALL, "name", "parameter"], "full")
    any_number = (F.col("type") == "DOUBLE") & F.col("given").rlike("^(BIGINT|DECIMAL|FLOAT)")
    fits = (F.col("given") == F.col("type")) | any_number | ((F.col("given") == "VOID") & ~F.col("required"))
    error = (
        F.when(F.col("type").isNull(), F.concat(F.lit("unknown "), "parameter"))
        .when(F.col("given").isNull() & F.col("required"), F.concat(F.lit("missing "), "parameter"))
        .when(~fits, F.concat(F.lit("wrong type of "), "parameter"))
    )
    errors = both.withColumn("error", error).where("error is not null")
    return errors.groupBy(*CALL).agg(F.array_sort(F.collect_set("error")).alias("errors"))


def _in_order(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Calls and results with the number of the identifier's use and the row before.

    Within a turn, calls come before results. Results without a turn come last.
    """
    rows = calls.select(*CALL, "turn", "name", F.col("arguments").alias("written"), F.lit(True).alias("is_call")).unionByName(
        results.select(*CALL, "turn", "content", F.lit(False).alias("is_call")), allowMissingColumns=True
    )
    order = (F.col("turn").isNull() & ~F.col("is_call"), "turn", F.desc("is_call"), "name", "written", "content")
    same = Window.partitionBy(*CALL).orderBy(*order)
    return rows.where("conv_id is not null and call_id is not null").select(
        "*",
        F.count_if("is_call").over(same.rowsBetween(Window.unboundedPreceding, 0)).alias("use"),
        F.lag(F.struct("is_call", "turn")).over(same).alias("before"),
    )


def _needed_uses(uses: DataFrame, needs: DataFrame) -> DataFrame:
    """``needs`` for each use of an identifier: it needs the last use of the other one up to its turn, or else the first."""
    asked = needs.select(*CALL, "needed_id").distinct().join(uses, CALL)
    asked = asked.select("conv_id", F.col("needed_id").alias("call_id"), "turn", F.struct("call_id", "use").alias("asks"))
    up_to = Window.partitionBy(*CALL).orderBy("turn", F.col("asks").isNotNull(), "use").rowsBetween(Window.unboundedPreceding, 0)
    last = F.coalesce(F.max("use").over(up_to), F.lit(1).cast("long")).alias("use")
    met = uses.unionByName(asked, allowMissingColumns=True).select("conv_id", "call_id", "asks", last).where("asks is not null")
    return met.select("conv_id", F.col("asks").alias("call_id"), F.struct("call_id", "use").alias("needed_id"))


def link_calls(calls: DataFrame, results: DataFrame, needs: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row for each call and each result without one: ``conv_id, call_id, turn, level, valid, errors, json``.

    ``calls`` has ``conv_id, call_id, turn, name, arguments`` with arguments as
    JSON text, ``results`` has ``conv_id, call_id, turn, content``. A call gets the
    first result that follows it before its identifier is used again. Other
    results, and rows with a null conversation or identifier, are returned with an
    error and without a level. ``valid`` says that the arguments are a JSON object
    that fits the tool, that a result exists, that no cycle holds the call and that
    its identifier is not used twice in its turn. ``json`` has sorted keys and no
    spaces. Order by conv_id, level, turn and call_id to replay the calls.
    """
    rows = saved(_in_order(calls, results), "calls")
    uses = rows.where("is_call").select(*CALL, "use", "turn")
    use = F.struct("call_id", "use")
    parsed = rows.where("is_call").withColumns({"call_id": use, "arguments": F.try_parse_json("written")})
    # The first result after a call has the number of its use.
    answers = rows.where("not is_call and before.is_call").select("conv_id", F.struct("call_id", "use").alias("call_id"), F.struct("content").alias("answer"))
    linked = parsed.join(answers.hint("shuffle_hash"), CALL, "left").join(call_levels(uses.withColumn("call_id", use), _needed_uses(uses, needs)), CALL, "left").join(
        argument_errors(parsed, parameters), CALL, "left"
    )
    is_object = F.coalesce(F.schema_of_variant("arguments").startswith("OBJECT"), F.lit(False))
    answered = F.col("answer").isNotNull()
    repeated = F.coalesce(F.col("before.is_call"), F.lit(False)) & F.col("before.turn").eqNullSafe(F.col("turn"))
    known = parameters.select(F.col("name").alias("tool")).distinct()
    none = F.array().cast("array<string>")
    problems = F.concat(
        F.when(is_object, none).otherwise(F.array(F.lit("arguments are no JSON object"))),
        F.when(F.col("tool").isNull(), F.array(F.lit("unknown tool"))).otherwise(none),
        F.when(answered, none).otherwise(F.array(F.lit("no result"))),
        F.when(F.col("level").isNull(), F.array(F.lit("needs itself"))).otherwise(none),
        F.when(repeated, F.array(F.lit("repeated identifier"))).otherwise(none),
        F.coalesce("errors", none),
    )
    record = F.struct("arguments", F.col("call_id.call_id").alias("id"), "name", F.col("answer.content").alias("result"))
    checked = linked.join(known, F.col("name") == F.col("tool"), "left").select(
        "conv_id", F.col("call_id.call_id").alias("call_id"), "turn", "level",
        (F.size(problems) == 0).alias("valid"), problems.alias("errors"), F.to_json(record).alias("json"),
    )

    def failed(some: DataFrame, error: Column, *fields: Column | str) -> DataFrame:
        return some.select(
            *CALL, "turn", F.lit(None).cast("int").alias("level"), F.lit(False).alias("valid"),
            F.array(error).alias("errors"), F.to_json(F.struct(*fields)).alias("json"),
        )

    identifier, content = F.col("call_id").alias("id"), F.col("content").alias("result")
    spare = rows.where("not is_call and not coalesce(before.is_call, false)")
    error = F.when(F.col("use") > 0, F.lit("repeated result")).otherwise(F.lit("result without a call"))
    unnamed, lost = "conv_id is null or call_id is null", F.lit("no conversation or identifier")
    return (
        checked.unionByName(failed(spare, error, identifier, content))
        .unionByName(failed(calls.where(unnamed), lost, "arguments", identifier, "name"))
        .unionByName(failed(results.where(unnamed), lost, identifier, content))
    )
