"""Chat formatting with linked tool calls.

Collected chats hold messages, the tool calls that assistant messages make,
and tool results that may arrive late, twice or never.  Calls and results are
joined by their identifier, which may come back in later turns, put in topological order, checked against the
tools' argument schemas, and written as canonical JSON, one record per row.

The order: a message stands before its calls, a call before its results.  A
call that uses another call's result (an argument string "$<call id>")
stands after it; everything else keeps the order of the turns.  No step
gathers a conversation in one place, so one may hold any share of all rows.
"""

from __future__ import annotations

import json
from collections.abc import Container, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import map_texts, written

#: Columns of the messages table that format_chats() reads.
MESSAGES = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
)

_TYPES = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list,
    "null": type(None),
}
_REFERENCE = r'"\$([^"\\]+)"'

#: Order of calls, and of what asks for them, within a conversation: the results of a turn stand after its messages.
_ORDER = ("turn", "is_result", "message", "nth")


def canonical_json(value) -> str:
    """JSON with sorted keys and without spaces; letters beyond ASCII stay as they are, half a surrogate pair as its escape."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return text.encode("utf-8", "backslashreplace").decode()


def _is_of_type(value, kind: str) -> bool:
    return isinstance(value, _TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def schema_problems(value, schema: dict, references: Container[str] = (), at: str = "arguments") -> list[str]:
    """What keeps value from fitting a JSON schema of types, properties, required, enum and items.

    "$" and one of the references stand for another call's result, which fits
    any type; any other string is just a string.
    """
    if isinstance(value, str) and value.startswith("$") and value[1:] in references:
        return []
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_of_type(value, kind) for kind in kinds):
        return [f"{at} is not of type {' or '.join(kinds)}"]
    if "enum" in schema and value not in schema["enum"]:
        return [f"{at} is none of the allowed values"]
    problems = []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        problems += [f"{at}.{name} is missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                problems += schema_problems(value[name], known[name], references, f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                problems.append(f"{at}.{name} is unknown")
    if isinstance(value, list) and "items" in schema:
        problems += [p for i, x in enumerate(value) for p in schema_problems(x, schema["items"], references, f"{at}[{i}]")]
    return problems


def _linked(spark: SparkSession, calls: DataFrame, asks: DataFrame) -> DataFrame:
    """asks with call, the key of the call that each means by its id: null if its conversation has none.

    asks are ordered among the calls by the columns of _ORDER.  An ask means
    the latest call before it or, without one, the first after it.  Any share
    of the calls may have the same id, so the rows are dealt by ranges of the
    order, and each range hands its last call on to the next.
    """
    group = ["conv_id", "id"]
    rows = calls.select(*group, *_ORDER, "call").unionByName(asks.withColumn("call", F.lit(None).cast("long")), True)
    ranges = rows.repartitionByRange(*group, *_ORDER, "call").withColumn("part", F.spark_partition_id())
    rows = written(spark, ranges, "call-links")
    before = Window.partitionBy("part", *group).orderBy(*_ORDER, "call").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("near", F.last("call", ignorenulls=True).over(before))

    at = F.when(F.col("call").isNotNull(), F.struct(*_ORDER, "call"))
    parts = rows.groupBy("part", *group).agg(F.max_by("call", at).alias("last"), F.min_by("call", at).alias("first"))
    over = Window.partitionBy(*group).orderBy("part")
    parts = parts.select(
        F.col("part").alias("p"), F.col("conv_id").alias("c"), F.col("id").alias("i"),
        F.last("last", ignorenulls=True).over(over.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("first", ignorenulls=True).over(
            over.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ).alias("first"),
    )
    same = (F.col("part") == F.col("p")) & F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("id") == F.col("i"))
    return rows.where("call is null").join(parts, same).select(
        *asks.columns, F.coalesce("near", "earlier", "first").alias("call")
    )


def _call_places(spark: SparkSession, calls: DataFrame, uses: DataFrame) -> DataFrame:
    """calls (with their key, call) with the place at which each can stand.

    uses holds the pairs call, need of calls that use another's result.  Adds
    place (turn and nth of the latest call that it waits for, or its own),
    depth (calls to wait for in a row at that place) and cyclic.  Each round
    settles the calls whose needs are settled, so there are as many rounds as
    the longest chain of calls that use each other's results.
    """
    own = F.struct("turn", "nth")
    if uses.isEmpty():
        return calls.select("*", own.alias("place"), F.lit(0).alias("depth"), F.lit(False).alias("cyclic"))
    waiting = uses.groupBy("call").agg(F.count(F.lit(1)).alias("needs"))
    plain = calls.join(waiting, "call", "left_anti")
    settled = written(spark, plain.select("call", own.alias("place"), F.lit(0).alias("depth")), "calls")
    open_calls = written(spark, calls.join(waiting, "call").select("call", own.alias("own"), "needs"), "calls")
    while not open_calls.isEmpty():
        latest = (
            uses.join(open_calls.select("call"), "call", "left_semi")
            .join(settled.select(F.col("call").alias("need"), "place", "depth"), "need")
            .groupBy("call")
            .agg(F.count(F.lit(1)).alias("met"), F.max(F.struct("place", "depth")).alias("last"))
        )
        ready = open_calls.join(latest, "call").where("met = needs").select(
            "call", F.greatest("own", "last.place").alias("place"),
            F.when(F.col("own") > F.col("last.place"), 0).otherwise(F.col("last.depth") + 1).alias("depth"),
        )
        ready = written(spark, ready, "calls")
        if ready.isEmpty():
            break
        settled = settled.unionByName(ready)
        open_calls = written(spark, open_calls.join(ready, "call", "left_anti"), "calls")
    cyclic = open_calls.select("call", F.col("own").alias("place"), F.lit(0).alias("depth"))
    placed = settled.withColumn("cyclic", F.lit(False)).unionByName(cyclic.withColumn("cyclic", F.lit(True)))
    return calls.join(placed, "call")


def _records(tools: dict[str, dict]):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, notes = [], []
            for row in batch.itertuples(index=False):
                problems = row.problems.split("; ") if row.problems else []
                if row.kind == "call":
                    record = {"type": "call", "id": row.id, "name": row.name, "arguments": row.content}
                    try:
                        arguments = json.loads(row.content or "")
                        known = () if row.references is None else set(row.references)
                        found = schema_problems(arguments, tools[row.name], known) if row.name in tools else ["unknown tool"]
                        canonical_json({"arguments": arguments})
                    except RecursionError:
                        problems.append("arguments are nested too deeply")
                    except ValueError:
                        problems.append("arguments are not JSON")
                    else:
                        record["arguments"] = arguments
                        problems += found
                elif row.kind == "result":
                    record = {"type": "result", "id": row.id, "content": row.content}
                else:
                    record = {"type": "message", "role": row.name, "content": row.content}
                texts.append(canonical_json(record))
                notes.append("; ".join(problems))
            yield batch[["conv_id", "turn", "nth", "depth", "step", "kind"]].assign(problems=notes, record=texts)

    return write


def format_chats(spark: SparkSession, messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Link, order, check and serialise the messages, calls and results of chats.

    messages has the columns of MESSAGES, a tool result being a message of
    role "tool"; tools maps each tool's name to the JSON schema of its
    arguments.  Returns conv_id, turn, nth, depth and step, by which the
    records of a conversation are ordered, kind (message, call or result),
    problems (what is wrong with a record, or an empty string) and record
    (canonical JSON).

    Nothing is dropped but messages that repeat another in every column.  An
    identifier may come back within a conversation or be missing, which counts
    as one more identifier: a result, or an argument that uses one, belongs to
    the latest earlier call with its identifier, or to the first later one if
    there is none.  Messages without conv_id are one conversation.  A result
    without a call keeps its own turn and says so; a call without a result
    says so; an argument "$x" is plain text where no call has the identifier x;
    arguments that are not JSON, or nested too deeply, stay text; calls that wait for each other in a circle keep their own turns
    and say so.  Null texts are null in the JSON.  Other columns are ignored.
    """
    names = ["conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"]
    rows = messages.select(*names).distinct()
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    message = F.xxhash64("role", "text", "tool_calls", "tool_call_id").alias("message")
    calls = rows.select("conv_id", "turn", message, F.posexplode("tool_calls").alias("nth", "made")).select(
        "conv_id", F.coalesce("made.id", F.lit("")).alias("id"), "turn", F.lit(False).alias("is_result"), "message", "nth",
        "made.name", "made.arguments", F.monotonically_increasing_id().alias("call"),
    )
    calls = written(spark, calls, "calls")  # the keys stay as they are from here on
    needs = F.array_distinct(F.regexp_extract_all("arguments", F.lit(_REFERENCE), F.lit(1)))
    uses = calls.select("*", F.explode(needs).alias("need")).select(
        "conv_id", F.col("need").alias("id"), "turn", "is_result", "message",
        # Any call of the same message can be meant, but of those with the call's own id only an earlier one.
        F.when(F.col("need") == F.col("id"), F.col("nth")).otherwise(2**31 - 1).alias("nth"),
        F.col("call").alias("user"), F.lit(None).cast("string").alias("content"),
    )
    results = rows.where(is_result).select(
        "conv_id", F.coalesce("tool_call_id", F.lit("")).alias("id"), "turn", F.lit(True).alias("is_result"), message,
        F.lit(0).alias("nth"), F.lit(None).cast("long").alias("user"), F.col("text").alias("content"),
    )
    linked = written(spark, _linked(spark, calls, uses.unionByName(results)), "call-links")
    used = linked.where("user is not null and call is not null")
    references = used.groupBy(F.col("user").alias("call")).agg(F.collect_set("id").alias("references"))
    uses = used.select(F.col("user").alias("call"), F.col("call").alias("need"))
    results = linked.where("user is null").select("conv_id", "id", "turn", "content", "call")
    placed = written(spark, _call_places(spark, calls, uses), "calls")

    answered = results.where("call is not null").select("call").distinct().withColumn("answered", F.lit(True))
    columns = ["conv_id", "turn", "nth", "depth", "step", "kind", "id", "name", "content", "problems", "references"]
    notes = F.concat_ws(
        "; ", F.when(F.col("answered").isNull(), "no result"), F.when(F.col("cyclic"), "calls wait for each other")
    )
    call_rows = placed.join(answered, "call", "left").join(references, "call", "left").select(
        "conv_id", F.col("place.turn").alias("turn"), F.col("place.nth").alias("nth"), "depth", F.lit(1).alias("step"),
        F.lit("call").alias("kind"), "id", "name", F.col("arguments").alias("content"), notes.alias("problems"), "references",
    )
    result_columns = [F.lit(2).alias("step"), F.lit("result").alias("kind"), "id", F.lit(None).cast("string").alias("name"), "content"]
    result_rows = results.join(placed.select("call", "place", "depth"), "call").select(
        "conv_id", "place.turn", "place.nth", "depth", *result_columns, F.lit("").alias("problems")
    )
    lost_rows = results.where("call is null").select(
        "conv_id", "turn", F.lit(-1).alias("nth"), F.lit(0).alias("depth"), *result_columns, F.lit("no call").alias("problems")
    )
    message_rows = rows.where(~is_result).select(
        "conv_id", "turn", F.lit(-1).alias("nth"), F.lit(0).alias("depth"), F.lit(0).alias("step"),
        F.lit("message").alias("kind"), F.lit(None).cast("string").alias("id"), F.col("role").alias("name"),
        F.col("text").alias("content"), F.lit("").alias("problems"),
    )
    others = [message_rows, result_rows, lost_rows]
    everything = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), others, call_rows).select(*columns)
    return map_texts(
        everything,
        _records(tools),
        "conv_id long, turn long, nth int, depth int, step int, kind string, problems string, record string",
    )


def in_order(records: DataFrame) -> DataFrame:
    """records with position, from 0 within each conversation; for tables whose conversations fit a task."""
    order = Window.partitionBy("conv_id").orderBy("turn", "nth", "depth", "step", "record")
    return records.withColumn("position", F.row_number().over(order) - 1)
