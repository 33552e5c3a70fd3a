"""Chat formatting: tool calls linked with their results, checked, ordered and serialised."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.tables import durable

# How an argument refers to the result of another call: {"$result": "<call id>"}.
REFERENCE = r'"\$result"\s*:\s*"([^"]+)"'
_KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def canonical(value) -> str:
    """JSON with sorted keys, no spaces and text as it is."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False,
                      allow_nan=False)


def schema_error(value, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks a JSON schema made of ``type``, ``enum``,
    ``properties``, ``required``, ``additionalProperties`` and ``items``; None if it fits. A reference
    to another call's result fits everywhere, as its value is not known yet."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kind = schema.get("type")
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    fits = {"number": number, "integer": number and value == int(value), None: True}.get(
        kind, isinstance(value, _KINDS.get(kind, ())))
    if not fits:
        return f"{at}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name}: unknown"
            if name in known and (error := schema_error(value[name], known[name], f"{at}.{name}")):
                return error
    if isinstance(value, list) and "items" in schema:
        for i, x in enumerate(value):
            if error := schema_error(x, schema["items"], f"{at}[{i}]"):
                return error
    return None


def _numbered(df: DataFrame) -> DataFrame:
    """``df`` with ``nth``: the how manieth row of its conversation and identifier a row is, by turn.
    Rows that lack either have none."""
    whole = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    rest = [c for c in df.columns if c not in ("conv_id", "call_id", "turn")]
    order = Window.partitionBy("conv_id", "call_id").orderBy("turn", *rest)
    return df.where(whole).withColumn("nth", F.row_number().over(order)).union(
        df.where(~whole).withColumn("nth", F.lit(None).cast("int")))


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``nth`` and ``level`` of each call: 0 if its arguments use no other
    call's result, else one more than the highest level among the calls they use. Of calls with the
    same identifier the last one of an earlier turn is meant, or else the first. Calls on a cycle, or
    behind one, have none. There is a round per level, over the references that are still open."""
    key = ["conv_id", "call_id", "nth"]
    calls = calls.where("nth is not null")
    uses = calls.select(*key, "turn", F.explode(F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))).alias("used"))
    # References stand before the calls of their own turn, so the last call before each is earlier.
    both = uses.select("conv_id", "used", "turn", F.lit(0).alias("kind"), "call_id", "nth",
                       F.lit(None).cast("int").alias("made")).union(
        calls.join(uses.select("conv_id", F.col("used").alias("call_id")).distinct(),
                   ["conv_id", "call_id"], "left_semi").select(
            "conv_id", "call_id", "turn", F.lit(1), F.lit(None), F.lit(None), "nth"))
    same = Window.partitionBy("conv_id", "used")
    so_far = same.orderBy("turn", "kind").rowsBetween(Window.unboundedPreceding, 0)
    waiting = durable(both.select(*key, "used", "kind", F.coalesce(
        F.max("made").over(so_far), F.min("made").over(same)).alias("used_nth"))
        .where("kind = 0 and used_nth is not null").drop("kind"))
    ready = calls.select(*key).join(waiting, key, "left_anti")
    done, level = ready.withColumn("level", F.lit(0)), 0
    open_now = waiting.count()
    while open_now:
        level += 1
        left = durable(waiting.join(
            ready.withColumnsRenamed({"call_id": "used", "nth": "used_nth"}),
            ["conv_id", "used", "used_nth"], "left_anti").select(waiting.columns))
        ready = durable(waiting.select(*key).distinct().join(left, key, "left_anti"))
        done = done.union(ready.withColumn("level", F.lit(level)))
        waiting, before = left, open_now
        open_now = left.count()
        if open_now == before:
            break
    return done


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Calls (``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` as JSON text) joined with
    results (``conv_id``, ``turn``, ``call_id``, ``content``) by conversation and identifier, and
    written as chat messages. ``tools`` has the JSON schema of each tool's arguments.

    Returns a row per call, and one per result without a call: ``conv_id``, ``call_id``, ``level``,
    ``turn``, ``status``, ``error``, ``call_message`` and ``result_message``. Sorted by ``level``, ``turn``
    and ``call_id``, every call stands behind those whose results its arguments use. ``status`` is
    ``linked``; or what is wrong first, in this order: ``no_identifier`` (no conversation or no
    identifier, so nothing to link by), ``no_call``, ``unknown_tool``, ``invalid_arguments`` (``error`` says where), ``cycle``, ``no_result``. Messages are canonical JSON; a
    call whose arguments are not a JSON value has none.

    Where an identifier occurs again in a conversation, its first call by turn belongs to its first
    result, the second to the second, and so on. No row is left out."""
    key = ["conv_id", "call_id", "nth"]
    asked = durable(_numbered(calls.select("conv_id", "call_id", "turn", "name", "arguments")))
    answers = _numbered(results.select("conv_id", "call_id", "turn", "content")).withColumnRenamed(
        "turn", "answered")
    joined = asked.withColumn("called", F.lit(True)).join(call_levels(asked), key, "left").join(
        answers.withColumn("returned", F.lit(True)), key, "full").withColumn(
        "conv_id", F.col("conv_id").cast("string"))  # pandas would round numbers beside nulls

    def judge(row) -> tuple[str, str | None, str | None]:
        if row.called is not True:
            return ("no_call" if row.identified else "no_identifier"), None, None
        try:
            arguments = json.loads(row.arguments or "")
            message = canonical({"role": "assistant", "tool_calls": [{
                "id": row.call_id, "type": "function",
                "function": {"name": row.tool, "arguments": arguments}}]})
        except ValueError:
            return ("invalid_arguments" if row.identified else "no_identifier",
                    "arguments: not JSON", None)
        if not row.identified:
            return "no_identifier", None, message
        if row.tool not in tools:
            return "unknown_tool", None, message
        if error := schema_error(arguments, tools[row.tool]):
            return "invalid_arguments", error, message
        if pd.isna(row.level):
            return "cycle", None, message
        return ("linked" if row.returned is True else "no_result"), None, message

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["identified"] = batch["conv_id"].notna() & batch["call_id"].notna()
            rows = batch.rename(columns={"name": "tool"}).itertuples(index=False)
            found = [judge(r) for r in rows]
            out = batch[["conv_id", "call_id", "level"]].copy()
            out["turn"] = batch["turn"].fillna(batch["answered"])
            out["status"], out["error"], out["call_message"] = zip(*found) if found else ([], [], [])
            out["result_message"] = [
                canonical({"role": "tool", "tool_call_id": i, "content": c or ""})
                if r is True else None
                for i, c, r in zip(batch["call_id"], batch["content"], batch["returned"])]
            yield out

    return joined.mapInPandas(write, "conv_id string, call_id string, level int, turn long, "
                              "status string, error string, call_message string, "
                              "result_message string").withColumn(
        "conv_id", F.col("conv_id").cast("long"))
